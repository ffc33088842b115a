"""Small random tables with frequent ties, nulls, duplicates and boundary values.

All data, including the corrupted text, is synthetic.
"""

import json
import random

from tests import rows

MATCHES = [1, 2, 3, 4, 5]
TEAMS = [100, 200, 300]
OBJECTS = [1, 2, 3, 4, 5, 6, 7, 8, 55, 55]
# Segments start just before minute, class and period boundaries.
SEGMENT_START_SECONDS = [0, 57, 117, 297, 2698, 9117, 9297, 80_000]
TIME_STEPS = [0, 0.5, 1, 1.25, 2, 3, 3.5, 5, 6, 8.5]
XS = [-60.0, -52.5, -40.0, -6.0, -5.0, -0.25, 0.0, 3.0, 5.5, 6.0, 12.0, 36.0, 52.5]
YS = [-34.0, -5.0, 0.0, 0.0, 0.0, 4.0, 5.0, 34.0, 34.5]
BAD_CLOCKS = [
    "",
    "0:00:01",
    "00:00",
    "00:00:01.",
    " 00:00:01",
    "00:00:01\n",
    "٠٠:٠٠:٠١",
    "aa:bb:cc",
]
TEXTS = ["", " ", "Zoë", "Zoë", "a,b", 'say "hi"', "😀" * 255, "n" * 256, None, None]
DAYS = [
    "2001-02-29",
    "2001-2-3",
    "2001-02-03 ",
    "2001-02-03T00:00:00",
    "2001-13-01",
    "",
    None,
]
KICK_OFFS = [
    "2025-03-30T02:30:00",
    "2025-09-01T20:00:00Z",
    "2025-09-01T23:59:59-03:30",
    "2025-09-01 20:00:00",
    "2025-09-31T20:00:00",
    "2025-09-01T24:00:00",
    "2025-09-01T20:00:60",
    "2025-09-01T20:00:00.5",
    None,
]


def dirty_tables(seed):
    """Generate rows for all tables, keyed by table name."""
    generator = DirtyDataGenerator(seed)
    return {
        **generator.stored(),
        **generator.decoded_feed(),
        **generator.text_feed(),
        **generator.further_inputs(),
    }


class DirtyDataGenerator(random.Random):
    def mostly(self, default, *edge_cases, share=0.1):
        return self.choice(edge_cases) if self.random() < share else default

    def seconds(self):
        return float(self.choice(SEGMENT_START_SECONDS) + self.choice(TIME_STEPS))

    def detection(self):
        sample = rows.sample(
            self.mostly(self.choice(OBJECTS), None),
            self.mostly(self.choice(XS), None),
            self.mostly(self.choice(YS), None),
            self.mostly(None, 0.5),
        )
        return self.mostly(sample, None, share=0.05)

    def frame(self, match_id, share=0.15):
        possession = {
            "group": self.choice(["home team", "away team", "Home Team", "", None]),
            "trackable_object": self.mostly(self.choice(OBJECTS), None, 99),
        }
        return rows.frame(
            match_id=match_id,
            frame=self.mostly(
                self.randrange(30), None, -3, 8191, 8192, 2**40, share=0.2
            ),
            timestamp=self.mostly(
                rows.clock(self.seconds()), None, *BAD_CLOCKS, share=share
            ),
            period=self.mostly(self.choice([1, 2]), None, share=share),
            data=self.mostly(
                [self.detection() for _ in range(self.randrange(7))], None
            ),
            possession=self.mostly(possession, None),
            arrival=self.choice([0, 1, 59, 60, 120, 180.5, 241, 300, 86_400])
            + 600 * match_id,
        )

    def spoil(self, fields, share):
        """Copy ``fields``, randomly replacing values with nulls or, for strings, edge-case text."""
        return {
            name: self.mostly(
                value, *(TEXTS if isinstance(value, str) else [None]), share=share
            )
            for name, value in fields.items()
        }

    def player(self, player_id, share):
        clock_times = ["00:00:00", "00:01:00.5", "00:01:58", "00:45:00", None]
        record = rows.player(
            player_id,
            trackable_object=self.mostly(player_id, *OBJECTS, share=share),
            team_id=self.choice(TEAMS[:2]),
            birthday=self.mostly("2000-02-29", *DAYS, share=0.4),
            start_time=self.mostly(self.choice(clock_times), *BAD_CLOCKS, share=share),
            end_time=self.mostly(
                self.choice([None, None, *clock_times]), *BAD_CLOCKS, share=share
            ),
            player_role=self.spoil({"name": "Left Back"}, share),
        )
        return self.mostly(self.spoil(record, share), None, share=share)

    def document(self, delivery_id, match_id, share):
        player_ids = self.choices(range(1, 12), k=10) if share else range(1, 9)
        metadata = rows.document(
            match_id,
            *(self.player(player_id, share) for player_id in player_ids),
            home_team=self.spoil(rows.team(self.choice(TEAMS)), share),
            away_team=self.spoil(rows.team(self.choice([*TEAMS, 400, 500])), share),
            home_team_coach=self.spoil(
                {"first_name": "Kim", "last_name": "Home"}, 6 * share
            ),
            date_time=self.choice(KICK_OFFS if share else KICK_OFFS[:3]),
        )
        return {**self.spoil(metadata, share), "delivery_id": delivery_id}

    def documents(self):
        deliveries = enumerate(self.choices([*MATCHES[1:], 6, 7, 8, 9], k=24))
        return [
            self.document(*ids, share=self.choice([0, 0.07, 0.07]))
            for ids in deliveries
        ]

    def decoded_feed(self):
        frames = [self.frame(self.choice(MATCHES)) for _ in range(300)]
        frames += [self.frame(6, share=0) for _ in range(20)]
        frames.append(rows.frame(match_id=7, timestamp=None, frame=None))
        frames += self.sample(frames, 30)
        return {"tracking_frames": frames, "match_metadata": self.documents()}

    def corrupted(self, text):
        record = json.loads(text)
        key = self.choice(list(record))
        return self.choice(
            [
                text[: self.randrange(len(text))],
                text + self.choice([" x", "}", text, ",1"]),
                self.choice(["null", "7", '"text"', "[]", "{}", " ", f"[{text}]"]),
                json.dumps(
                    {name: value for name, value in record.items() if name != key}
                ),
                json.dumps(
                    {
                        **record,
                        key: self.choice(["7", 7, 1.5, True, [], [1], {}, 2**70]),
                    }
                ),
                json.dumps({"extra": {"period": "x"}, **record}),
            ]
        )

    def text_feed(self):
        lines, files = [], []
        for file_prefix in [*MATCHES, 6, 7, "007", "x", "1" * 19]:
            corruption_rate = 0.3 if file_prefix in (1, 2, "x") else 0
            for line_no in range(40):
                line = rows.to_tracking_line(self.frame(0, corruption_rate))
                line = self.mostly(
                    self.mostly(line, line[:20]),
                    self.corrupted(line),
                    share=corruption_rate,
                )
                lines.append(
                    {
                        "file_name": f"{file_prefix}_tracking.txt",
                        "line_no": line_no,
                        "line": line,
                    }
                )
        for row in self.documents():
            body = rows.to_metadata_body(row)
            body = self.mostly(body, self.corrupted(body), share=0.3)
            files.append({**row, "file_name": "0_metadata.json", "body": body})
        return {"tracking_lines": lines, "metadata_files": files}

    def further_inputs(self):
        directions = [
            rows.direction(team, self.mostly(self.random() < 0.5, None), period, match)
            for match in MATCHES[:2]
            for period in (1, 2)
            for team in TEAMS
        ]
        raw_positions = [
            rows.position(
                self.choice(OBJECTS), self.seconds(), *self.choices(XS[2:10], k=2)
            )
            for _ in range(600)
        ]
        return {
            "attack_directions": directions + directions[::2],
            "raw_positions": raw_positions,
        }

    def stored(self):
        team_names = ["Team 100", "Team 200", "Team 300", "team 100", "Team 200 "]
        return {
            "team_dim": [rows.team(100), rows.team(200)],
            "player_dim": [
                rows.stored_player(
                    player_id, trackable_object={9: 1, 10: 55}.get(player_id, player_id)
                )
                for player_id in [1, 2, 3, 4, 5, 6, 7, 9, 10]
            ],
            "match_dim": [
                rows.result(
                    match_id,
                    *self.choices(team_names, k=2),
                    *self.choices(range(3), k=2),
                    day=self.choice([0, 0, 1, 40, 400, -400_000]),
                    competition=self.choice(["League", "League", "Cup", "cup"]),
                )
                for match_id in [1, 2, 3, 4, *range(20, 40)]
            ],
            "player_performance_fact": [
                rows.performance_row(
                    self.randrange(1, 12),
                    match_id=self.choice([*MATCHES, *MATCHES, 20, 21, 22, 23]),
                    team_id=self.mostly(self.choice(TEAMS[:2]), TEAMS[2]),
                    player_role=self.choice(["Left Back", "Forward", "Substitute"]),
                    seconds_played=self.choice([0, 0, -60, 60, 5400]),
                    goal=self.mostly(0, 1, 2),
                    own_goal=self.mostly(0, 1),
                )
                for _ in range(130)
            ],
            "spatial_fact": [
                rows.position(
                    self.choice(OBJECTS),
                    self.mostly(self.seconds(), -0.5, -2.0, -61.0, 1e9, share=0.05),
                    self.mostly(self.choice(XS), None),
                    self.mostly(self.choice(YS), None),
                    match_id=self.choice([1] * 40 + [2] * 15 + [3, 5]),
                    period=self.mostly(1, 2, 2, 2, -1, 4, -(2**31), share=0.3),
                )
                for _ in range(2500)
            ],
            "possession_fact": [
                rows.possession_row(
                    self.choice(OBJECTS),
                    self.mostly(self.seconds(), None, -0.5),
                    self.choice([100, *TEAMS]),
                    self.choice([1, 1, 1, 2, 4]),
                )
                for _ in range(300)
            ],
        }
