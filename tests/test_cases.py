"""Small hand-computed cases for the operators' edge semantics."""

import math

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.text import quote_aware_fields
from shelfwise.operators import  model as mf, prepare, profiling
from shelfwise.sources import drops

# Made-up drop files for the tests, with deliberately malformed lines.
DIRTY_RATINGS = [
    '"User-ID";"ISBN";"Book-Rating"',
    '"1";"0000000001";"8"',
    '"1";" 000000002X ";"0"',
    '"2";"0000000001";"oops"',
    '"x";"0000000003";"5"',
    '"3";"0000000003"',
    '"4";"0000000003";"7";"extra"',
    '"5";"0000000003";"nan"',
    "",
    '"6";"0000000004";"10.0"\r',
]

DIRTY_BOOKS = [
    "ISBN;Book-Title;Book-Author;Year-Of-Publication;Publisher;Image-URL-S;Image-URL-M;Image-URL-L",
    "0000000001;Café Stories;A. Writer;1999;North;s;m;l",
    "",
    '000000002X;"Salt &amp; Stone";B. Writer;2001;South;s;m;l',
    "0000000003;Short Row;C. Writer",
]


def line_table(spark, lines, file_name="drop.csv"):
    rows = [(i + 1, file_name, i + 1, bytearray(t.encode("latin-1"))) for i, t in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, raw binary")


def test_rating_drop_parsing(spark):
    parsed = drops.parse_rating_lines(line_table(spark, DIRTY_RATINGS))
    ok = sorted(tuple(r) for r in drops.accepted_ratings(parsed).select("user_id", "isbn", "rating").collect())
    assert ok == [(1, "0000000001", 8.0), (1, "000000002X", 0.0), (6, "0000000004", 10.0)]
    rejects = {r["line_no"]: (r["n_fields"], r["reason"]) for r in drops.rejected_ratings(parsed).collect()}
    assert rejects == {4: (3, "missing_rating"), 5: (3, "missing_user"), 6: (2, "missing_rating"),
                       7: (4, "too_many_fields"), 8: (3, "missing_rating")}
    audit = drops.rating_drop_audit(line_table(spark, DIRTY_RATINGS)).first()
    assert (audit["data_lines"], audit["accepted"], audit["rejected"], audit["blank_lines"]) == (8, 3, 5, 1)


def test_book_drop_repair_and_rejects(spark):
    lines = line_table(spark, DIRTY_BOOKS)
    kept = drops.repair_book_lines(lines).orderBy("line_no").collect()
    assert [r["line_no"] for r in kept] == [1, 2]
    assert kept[1]["text"] == "0000000001;Café Stories;A. Writer;1999;North;s;m;l"
    rejects = sorted((r["position"], r["n_fields"]) for r in drops.book_line_rejects(lines).collect())
    assert rejects == [(3, 9), (4, 3)]
    audit = drops.book_line_audit(lines).first()
    assert (audit["total"], audit["valid"], audit["rejected"]) == (4, 2, 2)


def test_book_drop_typed_read(spark):
    rows = {r["isbn"]: r for r in drops.read_book_lines(line_table(spark, DIRTY_BOOKS)).collect()}
    assert rows["000000002X"]["title"] == "Salt &amp; Stone"
    assert rows["0000000001"]["year"] == 1999 and rows["0000000001"]["title"] == "Café Stories"
    assert rows["0000000003"]["publisher"] is None and rows["0000000003"]["author"] == "C. Writer"


def test_quote_aware_split_edge_cases(spark):
    long_title = "x" * 50000
    df = spark.createDataFrame([('a;"b;c";;d',), ('ab"c;d',), ("",), (f'1;"{long_title}";3',)], "t string")
    got = [r[0] for r in df.select(quote_aware_fields("t")).collect()]
    assert got[0] == ["a", '"b;c"', "", "d"]
    assert got[1] == ['ab"c;d']
    assert got[2] == [""]
    assert len(got[3]) == 3 and len(got[3][1]) == 50002


def test_clean_ratings_keeps_one_copy_and_repeated_pairs(spark):
    rows = [(1, 10, ' "0001" ', 5, "2024-01-01"), (1, 10, ' "0001" ', 5, "2024-01-01"),
            (2, 10, "0001", 7, "2024-01-02"), (3, None, "0002", 1, "2024-01-03"),
            (4, 11, "   ", 1, "2024-01-03"), (5, 11, "0003", None, "2024-01-03"),
            (6, 12, "0004", 99, "2024-01-04")]
    df = spark.createDataFrame(rows, "event_id bigint, user_id bigint, isbn string, rating int, loaded_at string") \
        .withColumn("loaded_at", F.to_timestamp("loaded_at"))
    got = sorted((r["event_id"], r["isbn"], r["rating"]) for r in prepare.clean_ratings(df).collect())
    assert got == [(1, "0001", 5.0), (2, "0001", 7.0), (6, "0004", 99.0)]


def test_sparsity_filter_is_one_pass(spark):
    df = spark.createDataFrame([(1, 1, "A"), (2, 1, "B"), (3, 2, "A"), (4, 2, "C"), (5, 3, "B")],
                               "event_id bigint, user_id bigint, isbn string").withColumn("rating", F.lit(5.0))
    got = sorted((r["user_id"], r["isbn"]) for r in prepare.sparsity_filter(df, 2, 2).collect())
    assert got == [(1, "A"), (1, "B"), (2, "A")]


def test_first_appearance_index(spark):
    df = spark.createDataFrame([(1, 9, "2024-01-01"), (2, 3, "2024-01-02"), (3, 9, "2024-01-03"),
                                (4, 5, "2024-01-04")], "event_id bigint, user_id bigint, loaded_at string") \
        .withColumn("loaded_at", F.to_timestamp("loaded_at")).repartition(3)
    got = {r["user_id"]: r["user_idx"] for r in prepare.first_appearance_index(df, "user_id", "user_idx").collect()}
    assert got == {9: 0, 3: 1, 5: 2}


def test_describe_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "rating double")
    r = profiling.describe_column(df, "rating").first()
    assert r["count"] == 4 and r["mean"] == 4.0 and r["std"] == pytest.approx(4.082483, abs=1e-6)
    assert (r["q25"], r["q50"], r["q75"]) == (1.75, 2.5, 4.75)
    single = profiling.describe_column(spark.createDataFrame([(3.0,)], "rating double"), "rating").first()
    assert single["std"] is None


def test_histogram_edges_and_constant_column(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 11)], "v double")
    rows = profiling.equal_width_histogram(df, "v", 10).orderBy("bin").collect()
    assert [r["n"] for r in rows] == [1] * 10
    assert rows[0]["lower"] == 1.0 and rows[1]["lower"] == pytest.approx(1.9) and rows[-1]["upper"] == 10.0
    const = profiling.equal_width_histogram(spark.createDataFrame([(5.0,), (5.0,)], "v double"), "v", 4)
    rows = const.orderBy("bin").collect()
    assert [r["n"] for r in rows] == [0, 0, 2, 0]
    assert rows[0]["lower"] == 4.5 and rows[-1]["upper"] == 5.5


def _tiny_model(spark):
    users = spark.createDataFrame([(1, 0.5, [1.0, 2.0])], "user_id bigint, bias double, factors array<float>")
    items = spark.createDataFrame([("A", -1.0, [0.5, 1.0])], "isbn string, bias double, factors array<float>")
    meta = spark.createDataFrame([("m", 7.0, 2)], "model_name string, global_bias double, n_factors int")
    return mf.FactorModel(users, items, meta)


def test_prediction_formula(spark):
    rows = spark.createDataFrame([(1, 1, "A"), (2, 2, "A")], "event_id bigint, user_id bigint, isbn string")
    got = {r["user_id"]: r["prediction"] for r in mf.predict(rows, _tiny_model(spark)).collect()}
    assert got == {1: 9.0, 2: 6.0}


def _write_latin1(folder, name, lines):
    path = folder / name
    path.write_bytes("\n".join(lines).encode("latin-1"))
    return str(path)


def test_read_delimited_drops_long_rows_and_pads_short_ones(spark, tmp_path):
    from shelfwise.functions.text import clean_text, decimal_double, signed_long
    from shelfwise.sources.files import read_delimited

    path = _write_latin1(tmp_path, "ratings.csv", DIRTY_RATINGS[:8])
    df = read_delimited(spark, path)
    assert df.columns == ["User-ID", "ISBN", "Book-Rating"]
    rows = df.collect()
    assert len(rows) == 6
    short = [r for r in rows if r["User-ID"] == "3"][0]
    assert short["Book-Rating"] is None
    typed = df.select(signed_long(clean_text("`User-ID`")).alias("u"), clean_text("ISBN").alias("i"),
                      decimal_double(clean_text("`Book-Rating`")).alias("r")).dropna()
    assert sorted(map(tuple, typed.collect())) == [(1, "0000000001", 8.0), (1, "000000002X", 0.0)]


def test_read_delimited_comma_file_and_null_tokens(spark, tmp_path):
    from shelfwise.sources.files import read_delimited

    path = _write_latin1(tmp_path, "r.csv", ["a,b", "1,NA", "2,x"])
    got = sorted(map(tuple, read_delimited(spark, path, null_tokens=("NA",)).collect()))
    assert got == [("1", None), ("2", "x")]


def test_named_columns_and_single_column_split(spark, tmp_path):
    from shelfwise.sources.files import BOOK_FILE_COLUMNS, read_named_columns, split_single_column

    kept = [DIRTY_BOOKS[0], DIRTY_BOOKS[1]]
    path = _write_latin1(tmp_path, "books.csv", kept)
    named = read_named_columns(spark, path, BOOK_FILE_COLUMNS)
    assert named.count() == 2 and named.where("`Book-Title` = 'Café Stories'").count() == 1
    one_col = spark.createDataFrame([('"1";"0000000001";"8"',), ('"3";"0000000003"',)], "line string")
    split = split_single_column(one_col, "ratings").collect()
    assert [tuple(r) for r in split] == [("1", "0000000001", "8"), ("3", "0000000003", None)]
    with pytest.raises(ValueError):
        split_single_column(one_col, "authors")
    with pytest.raises(ValueError):
        split_single_column(one_col, "books")
    assert split_single_column(named, "books").columns == list(BOOK_FILE_COLUMNS)


def test_decode_ids_round_trip(spark):
    rows = spark.createDataFrame([(1, 9, "2024-01-01"), (2, 3, "2024-01-02")],
                                 "event_id bigint, user_id bigint, loaded_at string") \
        .withColumn("loaded_at", F.to_timestamp("loaded_at"))
    index = prepare.first_appearance_index(rows, "user_id", "user_idx")
    encoded = rows.join(index, "user_id").select("event_id", "user_idx")
    back = prepare.decode_ids(encoded, index, "user_idx")
    assert sorted((r["event_id"], r["user_id"]) for r in back.collect()) == [(1, 9), (2, 3)]


def test_line_numbers_from_text_files_survive_block_splits(spark, tmp_path):
    from shelfwise.sources.drops import lines_from_text_files

    lines_a = [f"line {i}" + ("\r" if i % 7 == 0 else "") for i in range(1, 3001)]
    lines_b = ["header", "", "x;y;z", "café"]
    (tmp_path / "a.csv").write_bytes("\n".join(lines_a).encode("latin-1"))
    (tmp_path / "b.csv").write_bytes("\n".join(lines_b).encode("latin-1"))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")  # many blocks per file
    try:
        text = spark.read.option("lineSep", "\n").text(str(tmp_path))
        assert text.rdd.getNumPartitions() > 3
        got = {(r["file_name"], r["line_no"]): bytes(r["raw"]).decode("latin-1")
               for r in lines_from_text_files(text).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    want = {("a.csv", i + 1): t for i, t in enumerate(lines_a)}
    want.update({("b.csv", i + 1): t for i, t in enumerate(lines_b)})
    assert got == want


def _lines(spark, rows):
    return spark.createDataFrame([(i, f, n, raw.encode("latin-1"), None) for i, (f, n, raw) in enumerate(rows)],
                                 "line_id long, file_name string, line_no int, raw binary, received_at timestamp")


def test_audits_have_a_row_for_every_file(spark):
    from shelfwise.sources import drops

    lines = _lines(spark, [("header.csv", 1, "a;b;c"), ("blank.csv", 1, " "), ("blank.csv", 2, "")])
    assert sorted(map(tuple, drops.rating_drop_audit(lines).collect())) == [("blank.csv", 0, 0, 0, 1), ("header.csv", 0, 0, 0, 0)]
    assert sorted(map(tuple, drops.book_line_audit(lines).collect())) == [("blank.csv", 0, 0, 0), ("header.csv", 1, 0, 1)]


def test_result_lists_keep_line_breaks(spark, tmp_path):
    from shelfwise.sources.files import write_result

    found = write_result(spark.createDataFrame([(1, "two\nlines")], "rank int, title string"), f"file:{tmp_path}/list")
    assert [tuple(row) for row in found.collect()] == [(1, "two\nlines")]


def test_long_ages_count(spark, tmp_path):
    from shelfwise.plans import ratings

    rows = [(1, None, "123456789012"), (2, None, " 34.0 "), (3, None, "x"), (4, None, None)]
    spark.createDataFrame(rows, "user_id long, location string, age string").write.parquet(f"{tmp_path}/readers.parquet")
    found = ratings.reader_age_describe(spark, str(tmp_path)).first()
    assert (found["count"], found["max"]) == (2, 123456789012.0)


def test_long_rows_are_dropped_even_if_the_rest_is_empty(spark, tmp_path):
    from shelfwise.sources.files import read_delimited

    path = _write_latin1(tmp_path, "long.csv", ["a;b;c", "1;2;3", "4;5;6;", '7;"8;8";9', "10;11"])
    assert sorted(row["a"] for row in read_delimited(spark, path).collect()) == ["1", "10", "7"]


def test_rating_files_with_any_separator(spark, tmp_path):
    from shelfwise.sources.rating_files import read_rating_files

    files = {
        "comma.csv": 'User-ID,ISBN,Book-Rating\r\n1,"0,1",8\r\n\r\n2,x,oops\r\n3,y,10.0,\r\n',
        "semicolon.csv": '\n"User-ID";"ISBN";"Book-Rating"\r"-4";" 00\u00e9X ";" 7 "\r4;5;6;\r5;a',
        "one.csv": '"User-ID;ISBN;Book-Rating"\n"6;""z"";0"\n"7;b;1;2"',
        "empty.csv": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode("latin-1"))
    assert sorted(map(tuple, read_rating_files(spark, f"file:{tmp_path}").collect())) == [
        ("comma.csv", 1, "0,1", 8.0), ("one.csv", 6, "z", 0.0), ("semicolon.csv", -4, "00\u00e9X", 7.0)]


def test_a_best_seller_is_split_in_the_sparsity_filter(spark):
    """One book has half of all ratings; its partition must be split, not read by one task."""
    from shelfwise.operators.prepare import sparsity_filter

    rows = spark.range(200_000).selectExpr("id AS event_id", "id % 5000 AS user_id", "if(id % 2 = 0, 'hot', concat('b', id % 999)) AS isbn", "5D AS rating")
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
               "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {key: spark.conf.get(key, None) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        kept = sparsity_filter(rows)
        assert len(kept.collect()) == 200_000
        assert "skew=true" in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
