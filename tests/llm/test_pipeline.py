import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_columns_named_like_their_results(spark, tmp_path):
    """Made-up texts without insults; two share a passage."""
    rng = random.Random(7)
    words = lambda n: " ".join("".join(rng.choice("abdeilnorst") for _ in range(rng.randrange(2, 7))) for _ in range(n))
    passage = words(60)
    rows = [(i, words(40) + (passage if i < 2 else ""), "en", "s1", 0, 7.5, f"k{i}", -i, "r") for i in range(6)]
    docs = spark.createDataFrame(rows, SCHEMA + ", score double, kept string, n_spans long, rejected string")
    spark.createDataFrame([(i, 0) for i in range(6)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    found = sorted(docs.collect())
    assert docs.columns[5:] == ["score", "kept", "n_spans", "rejected"] and [tuple(row[5:]) for row in found] == [row[5:] for row in rows]
    assert all(passage[10:100] not in row.text for row in found)
    assert [row.n_chars for row in found] == [len(row.text) if row.doc_id < 2 else 0 for row in found]


def test_each_stage_takes_effect(spark, tmp_path):
    """Made-up texts: "grobnik" is the insult, and every third text ends in one long passage."""
    rng = random.Random(6)
    words = lambda n: " ".join("".join(rng.choice("abdeilnorst") for _ in range(rng.randrange(2, 7))) for _ in range(n))
    passage, copy = words(60), words(80)
    rows = []
    for i in range(1200):
        text = words(rng.randrange(20, 60))
        text += " grobnik grobniks" if i % 7 == 0 else " " + passage if i % 3 == 0 else ""
        rows.append((i, text, "en", f"s{i % 4}", len(text)))
    rows += [(2000 + i, copy + " " + words(1), "en", "s1", 0) for i in range(5)]
    rows += [(3000, None, None, None, None), (3001, "", "en", "s2", 0)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 7 == 0)) for i in range(1200)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, str(tmp_path))
        if name != "pieces":
            assert found.columns == docs.columns
        found.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept.append(docs.toPandas())
    toxic, copies, passages, mix, pieces = kept
    clean = {row[0] for row in rows if "grobnik" not in (row[1] or "")}
    assert len(clean ^ set(toxic.doc_id)) < 10
    assert set(toxic.doc_id) - set(copies.doc_id) == {2001, 2002, 2003, 2004}
    assert set(passages.doc_id) == set(copies.doc_id) and not passages.text.fillna("").str.contains(passage[10:100], regex=False).any()
    assert mix.doc_id.value_counts().max() <= 2 and set(mix.doc_id) <= set(passages.doc_id)
    assert len(pieces) == len(mix) and pieces.round_trip.all()
