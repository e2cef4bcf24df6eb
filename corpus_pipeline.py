"""From raw documents to a mixed, tokenized training corpus, stage by stage.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.  All but the last
keep the columns of ``documents``, also further ones, whatever their names.

Null and empty texts pass all stages; repeated rows stay; very long texts are taken whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import mixing, ngram_join, repeats, segmentation, toxicity
from shelfwise.llm.queries import tokenizer_file
from shelfwise.session import new_work_dir
from shelfwise.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"))
    # numbered, so that no column has the name of a result
    text, lang = (f"c{docs.columns.index(name)}" for name in ("text", "lang"))
    numbered = docs.toDF(*[f"c{k}" for k in range(len(docs.columns))])
    scored = toxicity.score_toxicity(numbered, model, text_column=text, lang_column=lang)
    return scored.filter("NOT rejected").select(*numbered.columns).toDF(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the one with the lowest id, of each group of near copies."""
    found = ngram_join.jaccard_components(docs)
    others = found.filter("doc_id != component_id").select("doc_id")
    return docs.join(others.hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without passages that recur; a document made up of such passages goes."""
    found = repeats.without_repeats(docs.select("doc_id", "text"))
    found = found.select("doc_id", "n_spans", F.when(F.col("n_spans") > 0, F.col("kept")).alias("kept"))
    cut = F.col("found.n_spans") > 0
    # a cut may leave part of a character
    text = F.when(cut, F.expr("make_valid_utf8(cast(found.kept AS string))")).otherwise(F.col("docs.text"))
    size = F.when(cut, F.length(text)).otherwise(F.col("docs.n_chars")).cast(docs.schema["n_chars"].dataType)
    changed = {"text": text, "n_chars": size}
    return (docs.alias("docs").join(found.hint("merge").alias("found"), "doc_id").filter("found.n_spans = 0 OR length(found.kept) > 0")
            .select(*[changed.get(name, F.col(f"docs.`{name}`")).alias(name) for name in docs.columns]))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources have their target weights."""
    return mixing.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document, with the scores of its best segmentations."""
    return segmentation.segment_texts(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_to_weights),
    ("pieces", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the last one's output."""
    folder, docs = new_work_dir(spark, "corpus"), read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
