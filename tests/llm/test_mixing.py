import pytest

from shelfwise.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, target string"


def filled(sizes, weights, share, most):
    """Targets by repeated resharing, source after source."""
    target, free, left = {}, dict(zip(sizes, weights)), share * sum(sizes.values())
    while free:
        per = left / sum(free.values())
        full = [s for s, w in free.items() if per * w > most * sizes[s]]
        if not full:
            return target | {s: per * w for s, w in free.items()}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
            del free[s]
    return target


def documents(spark):
    sources = ["b", "a", None, "\u00e9", "Z"]
    rows = [(i, "w " * (i * 37 % 900), sources[min(i % 9, 4)], "x", "y") for i in range(400)]
    return spark.createDataFrame(rows + [(400, None, "a", "x", "y"), (401, " \t\n", "only blanks", "x", "y"), (7, "w w", "a", "x", "y")], SCHEMA)


def test_targets_and_limits(spark):
    found = mixing.mix_sources(documents(spark), block_words=16).toPandas()
    assert len(found) == 403
    rows = documents(spark).toPandas()
    sizes = {s: int(rows[rows.source.isna() if s is None else rows.source == s].text.fillna("").map(lambda t: len(t.split())).sum())
             for s in ["Z", "a", "b", "only blanks", "\u00e9", None]}
    expected = filled(sizes, [3, 1, 2, 3, 1, 2], 1.5, 2)
    assert sorted(set(found.target.round(6))) == sorted({round(t, 6) for t in expected.values()})
    assert (found.taken <= 2 * found["size"]).all()
    for (size, target), part in found.groupby(["source_size", "target"]):
        assert abs(part.taken.sum() - target) <= 16


def test_repeated_rows_without_words_stay_apart(spark):
    rows = [(1, None, "a", "x", "y"), (1, None, "a", "x", "y"), (1, " ", "a", "x", "y"), (2, "w w", "a", "x", "y"), (2, "w w", "a", "x", "y")]
    found = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((row.doc_id, row["size"]) for row in found) == [(1, 0)] * 3 + [(2, 2)] * 2


def test_reruns_agree(spark):
    order = ["doc_id", "size"]
    first = mixing.mix_sources(documents(spark)).toPandas().sort_values(order, ignore_index=True)
    again = mixing.mix_sources(documents(spark).repartition(7)).toPandas().sort_values(order, ignore_index=True)
    assert first.equals(again)


def test_slots_interleave_sources_evenly(spark):
    sizes = spark.createDataFrame([("a", 64000), ("b", 64000), ("c", 64000)], "source string, size long")
    plan = mixing.block_plan(mixing.source_targets(sizes, share=1.0), 100)
    slots = mixing.slot_schedule(plan).toPandas().sort_values("slot")
    total = len(slots)
    for number, part in slots.groupby("source_no"):
        assert part["rank"].tolist() == list(range(len(part)))
        head = slots.head(total // 7)
        assert abs((head.source_no == number).mean() - len(part) / total) < 0.02


def test_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
