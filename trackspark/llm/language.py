"""Language identification with a recurrent network that labels every byte."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length

from trackspark.llm.documents import select_with_key, text_or_empty
from trackspark.llm.recurrent import PAD_TOKEN, ByteBatch, ByteTagger, RecurrentSettings
from trackspark.llm.sampling import SampleLimit, balanced_sample
from trackspark.llm.words import counts_to_offsets, make_text_udf

UNDETERMINED = "und"
LETTER = r"\p{L}"
# Bytes whose predictions are pooled: ASCII letters and all bytes of non-ASCII characters.
IS_POOLED_BYTE = np.array(
    [chr(byte).isalpha() or byte >= 128 for byte in range(PAD_TOKEN)] + [False]
)
# Bytes that start a UTF-8 character.
IS_LEADING_BYTE = np.array([byte >> 6 != 0b10 for byte in range(PAD_TOKEN)] + [False])


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted network and the sorted language labels of its output classes."""

    languages: tuple[str, ...]
    tagger: ByteTagger

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``lang_score``, its probability averaged over the text's letters.

        The prediction depends only on the text. Null texts and texts without letters get ``und``
        with score 0, as do all texts if the model had no training data. Ties go to the language
        that sorts first. No shuffle is required.
        """
        prediction = make_text_udf(self._pool, "struct<lang:string,score:double>")(
            text_or_empty()
        )
        with_prediction = documents.withColumn("lang_pred", prediction)
        fields = {
            "lang_pred": col("lang_pred.lang"),
            "lang_score": col("lang_pred.score"),
        }
        return with_prediction.withColumns(fields)

    def stretches(self, text: Column) -> Column:
        """Return spans of consecutive characters with the same predicted language, in code points."""
        return make_text_udf(
            self._runs, "array<struct<lang:string,start:bigint,end:bigint>>"
        )(text)

    def _pool(self, texts: pa.Array) -> pa.Array:
        totals = np.zeros((len(texts), len(self.languages)))
        for text_indices, tokens, probabilities in self.tagger.tag(ByteBatch.of(texts)):
            np.add.at(
                totals,
                text_indices,
                (probabilities * IS_POOLED_BYTE[tokens][:, None]).sum(axis=0).T,
            )
        has_letters = np.asarray(pc.match_substring_regex(texts, LETTER))
        predictions = np.where(
            has_letters, np.array(self.languages)[totals.argmax(axis=1)], UNDETERMINED
        )
        scores = (
            totals.max(axis=1)
            / np.maximum(totals.sum(axis=1), 1e-9)
            * (predictions != UNDETERMINED)
        )
        return pa.StructArray.from_arrays(
            [pa.array(predictions), pa.array(scores)], ["lang", "score"]
        )

    def _runs(self, texts: pa.Array) -> pa.Array:
        labels = [np.zeros(0, np.intp)]
        for _, tokens, probabilities in self.tagger.tag(ByteBatch.of(texts)):
            labels.append(probabilities.argmax(axis=1).T[IS_LEADING_BYTE[tokens.T]])
        labels = np.concatenate(labels)
        offsets = counts_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())
        boundaries = np.union1d(offsets, np.flatnonzero(np.diff(labels)) + 1)
        run_offsets = np.searchsorted(boundaries, offsets)
        text_starts = np.repeat(offsets[:-1], np.diff(run_offsets))
        run_languages = pa.array(self.languages).take(labels[boundaries[:-1]])
        fields = [
            run_languages,
            pa.array(boundaries[:-1] - text_starts),
            pa.array(boundaries[1:] - text_starts),
        ]
        runs = pa.StructArray.from_arrays(fields, ["lang", "start", "end"])
        return pa.ListArray.from_arrays(run_offsets.astype(np.int32), runs)


def fit_identifier(
    documents: DataFrame,
    sample_limit: SampleLimit = SampleLimit(text_bytes=16 << 20),
    settings: RecurrentSettings = RecurrentSettings(),
) -> LanguageIdentifier:
    """Train a language identifier on the ``lang`` labels of a sample capped by ``sample_limit``.

    Rows with a null language or no letters are ignored, and duplicate texts count once.
    """
    training_documents = documents.filter(
        col("lang").isNotNull() & text_or_empty().rlike(LETTER)
    )
    num_bytes = octet_length(text_or_empty())
    label = col("lang").cast("string")
    labelled = select_with_key(
        training_documents, num_bytes.alias("n_bytes"), label.alias("label")
    )
    sample = balanced_sample(training_documents, labelled, sample_limit)
    if not sample.num_rows:
        return LanguageIdentifier((UNDETERMINED,), ByteTagger(1, settings))
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    tagger = ByteTagger(len(languages), settings)
    tagger.fit(ByteBatch.of(sample["text"].combine_chunks()), labels)
    return LanguageIdentifier(tuple(languages), tagger)
