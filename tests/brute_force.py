"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise, permutations, product

import numpy as np

BALL = 55


def group_by_key(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def is_located(row):
    return row["x"] is not None and row["y"] is not None


def is_on_pitch(row):
    return is_located(row) and abs(row["x"]) <= 52.5 and abs(row["y"]) <= 34


def place(row):
    return row["x"], row["y"]


def mirrored_zone(row):
    return math.floor(abs(row["x"]) / 6), math.floor(abs(row["y"]) / 5)


def track_of(row):
    return row["match_id"], row["period"], row["trackable_object"]


def points(positions):
    """Return the detection with the smallest non-null (x, y) for each track and timestamp."""
    groups = group_by_key(
        filter(is_located, positions), lambda row: (track_of(row), row["timestamp"])
    )
    return [min(detections, key=place) for detections in groups.values()]


def steps(track_points):
    """Yield pairs of consecutive points in a track that are at most two seconds apart."""
    for track in group_by_key(track_points, track_of).values():
        for start, end in pairwise(sorted(track, key=lambda row: row["timestamp"])):
            if end["timestamp"] - start["timestamp"] <= 2:
                yield start, end


def distance_sum(coordinates):
    return float(sum(math.dist(a, b) for a, b in combinations(coordinates, 2)))


def hull_area(coordinates):
    """Compute the convex hull area using the shoelace formula.

    An edge belongs to the hull if every point lies on it or to its left.
    """
    vertices = {(Fraction(x), Fraction(y)) for x, y in coordinates}

    def is_on_or_left_of_edge(a, b, c):
        cross_product = (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
        return cross_product > 0 or (cross_product == 0 and min(a, b) <= c <= max(a, b))

    edges = (
        edge
        for edge in permutations(vertices, 2)
        if all(is_on_or_left_of_edge(*edge, c) for c in vertices)
    )
    return float(sum(a[0] * b[1] - b[0] * a[1] for a, b in edges) / 2)


def count_cells_by_team(players):
    """Count pitch grid cells by the nearest player's team, given (team, x, y) per player."""
    cell_counts = {team: 0 for team, _, _ in players}
    for cx, cy in product(range(-50, 51, 5), range(-32, 33, 4)):
        _, nearest_team = min(
            ((x - cx) ** 2 + (y - cy) ** 2, team) for team, x, y in players
        )
        cell_counts[nearest_team] += 1
    return cell_counts


def find_component_roots(edges):
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def pagerank(weights):
    """Return (node, out-weight, in-weight, score) rows, given weights keyed by (source, target)."""
    nodes = sorted({node for edge in weights for node in edge})
    adjacency = np.array(
        [[weights.get((source, target), 0) for target in nodes] for source in nodes]
    )
    num_nodes = len(nodes)
    out_weights = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, adjacency / np.maximum(out_weights, 1), 1 / num_nodes
    )
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )
    return list(
        zip(
            nodes,
            out_weights.ravel().tolist(),
            adjacency.sum(axis=0).tolist(),
            scores.tolist(),
        )
    )


def cosine_similarities(vectors):
    """Map each key to its (similarity, other key) pairs, sorted by descending similarity."""
    keys = list(vectors)
    unit_vectors = np.array(
        [vectors[key] / np.linalg.norm(vectors[key]) for key in keys]
    )
    return {
        key: sorted(
            (pair for pair in zip(row.tolist(), keys) if pair[1] != key),
            key=lambda pair: (-round(pair[0], 10), pair[1]),
        )
        for key, row in zip(keys, unit_vectors @ unit_vectors.T)
    }


def elo_ratings(matches):
    """Apply Elo updates chronologically and return (team, matches, rating, peak) rows."""
    history = defaultdict(lambda: [1500.0])
    for match in sorted(matches, key=lambda match: (match["date_played"], match["id"])):
        if match["home_team"] != match["away_team"]:
            home = history[match["home_team"]]
            away = history[match["away_team"]]
            margin = match["home_team_score"] - match["away_team_score"]
            result = 0.5 if margin == 0 else float(margin > 0)
            rating_delta = 20 * (result - 1 / (1 + 10 ** ((away[-1] - home[-1]) / 400)))
            home.append(home[-1] + rating_delta)
            away.append(away[-1] - rating_delta)
    return [
        (team, len(ratings) - 1, ratings[-1], max(ratings))
        for team, ratings in history.items()
    ]


def zone_threat(positions):
    """Return (zone_x, zone_y, moves, threat) rows computed by value iteration."""
    ball_points = [row for row in points(positions) if row["trackable_object"] == BALL]
    ball_points = list(filter(is_on_pitch, ball_points))
    transitions = {mirrored_zone(row): [] for row in ball_points}
    for start, end in steps(ball_points):
        if mirrored_zone(start) != mirrored_zone(end):
            transitions[mirrored_zone(start)].append(mirrored_zone(end))
    threat = dict.fromkeys(transitions, 0.0)
    for _, (zone, destinations) in product(range(300), transitions.items()):
        if zone[0] >= 6 and zone[1] <= 3:
            threat[zone] = 1.0
        elif destinations:
            threat[zone] = (
                0.9
                * sum(threat[destination] for destination in destinations)
                / len(destinations)
            )
    return [(*zone, len(transitions[zone]), threat[zone]) for zone in transitions]


def zone_profiles(positions):
    """Count each person's on-pitch samples per mirrored zone."""
    person_positions = (
        row for row in positions if row["trackable_object"] != BALL and is_on_pitch(row)
    )
    profiles = {}
    for object_id, samples in group_by_key(
        person_positions, lambda row: row["trackable_object"]
    ).items():
        counts = Counter(map(mirrored_zone, samples))
        profiles[object_id] = np.array(
            [counts[zone] for zone in product(range(9), range(7))]
        )
    return profiles
