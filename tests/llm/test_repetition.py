"""Periodic runs against a plain search of all lags. All texts are made up."""

from __future__ import annotations

import random

from shoptrail.llm.repetition import periodic_runs, runs_of


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Every run by comparing each word with the one a period further, for all periods."""
    found: dict[tuple[int, int], int] = {}
    for lag in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - lag:
            end = at
            while end < len(words) - lag and words[end] == words[end + lag]:
                end += 1
            if end - at + lag >= max(6, 4 * lag):
                found.setdefault((at, end - at + lag), lag)
            at = end + 1
    return sorted(((start, length, lag) for (start, length), lag in found.items()), key=lambda run: (run[0], run[2]))


def made_up_loops(rng: random.Random, longest: int) -> list[bytes]:
    words: list[bytes] = []
    while rng.random() < 0.8:
        passage = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 8])) for _ in range(rng.randint(1, longest))]
        words += (passage * 12)[: rng.randint(1, len(passage) * 9)]
    return words


def test_runs_match_plain_search():
    rng = random.Random(5)
    for trial in range(600):
        texts = [made_up_loops(rng, 60 if trial % 10 == 0 else 9) for _ in range(rng.randint(1, 5))]
        of, runs = runs_of(texts)
        for k, words in enumerate(texts):
            assert [tuple(run) for run in runs[of == k].tolist()] == all_runs(words)


def test_loops_are_found_and_collapsed(spark):
    loop = "a b c " * 5
    rows = [(1, None), (2, ""), (3, " \n"), (4, f"start\t{loop}a\n end"), (4, f"start\t{loop}a\n end"), (None, "x " * 6), (5, "x " * 5), (6, "one two " * 20000), (7, "ß ü " * 4)]
    frame = spark.createDataFrame([(*row, 9) for row in rows], "doc_id int, text string, runs int")
    got = [(row["doc_id"], [tuple(run) for run in row["runs"]], row["collapsed"]) for row in periodic_runs(frame).collect()]
    looped = (4, [(1, 16, 3)], "start a b c end")
    assert got == [(1, [], ""), (2, [], ""), (3, [], ""), looped, looped, (None, [(0, 6, 1)], "x"), (5, [], "x x x x x"), (6, [(0, 40000, 2)], "one two"), (7, [(0, 8, 2)], "ß ü")]
    assert periodic_runs(frame.limit(0)).count() == 0
