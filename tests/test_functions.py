"""Column helpers on tiny frames, including odd inputs (nulls, empty text)."""

from pyspark.sql import functions as F

from edgeforge.functions import text as tx


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_split_literal_keeps_empty_pieces_and_pipe_is_literal(spark):
    assert _one(spark, tx.split_literal(F.col("v"), "|"), "a||b|") == ["a", "", "b", ""]
    assert _one(spark, tx.split_literal(F.col("v"), "|"), None) is None
    assert _one(spark, tx.split_literal(F.col("v"), "."), "9606.P1") == ["9606", "P1"]


def test_after_last_and_first(spark):
    assert _one(spark, tx.after_last(F.col("v"), "."), "9606.ENSP1") == "ENSP1"
    assert _one(spark, tx.after_last(F.col("v"), "."), "P2") == "P2"
    assert _one(spark, tx.after_first(F.col("v"), ":"), "HGNC:HGNC:5") == "HGNC:5"
    assert _one(spark, tx.before_first(F.col("v"), ":"), "HGNC:HGNC:5") == "HGNC"
    assert _one(spark, tx.before_first(F.col("v"), ":"), "plain") is None
    assert _one(spark, tx.after_first(F.col("v"), ":"), "plain") == "plain"


def test_nullify_rules(spark):
    assert _one(spark, tx.nullify(F.col("v"), "-"), "-") is None
    assert _one(spark, tx.nullify(F.col("v"), "-"), "-|-") == "-|-"
    assert _one(spark, tx.nullify_containing(F.col("v"), "NA"), "DNA repair") is None
    assert _one(spark, tx.nullify_containing(F.col("v"), "NA"), "na") == "na"


def test_unicode_trims(spark):
    assert _one(spark, tx.rtrim_unicode(F.col("v")), "Pain  \t") == "Pain"
    assert _one(spark, tx.ltrim_unicode(F.col("v")), "  MG30") == "MG30"


def test_decimal_parse(spark):
    assert _one(spark, tx.plain_double(F.col("v")), "-2.5") == -2.5
    assert _one(spark, tx.plain_double(F.col("v")), "-") is None
    assert _one(spark, tx.plain_double(F.col("v")), "1e5") is None
    assert _one(spark, tx.plain_double(F.col("v")), ".5") == 0.5


def test_numbers_sort_exactly_at_any_length(spark):
    """Digits past the twelfth decimal and numbers of over 26 whole digits still count."""
    ordered = ["1" + "0" * 40, "9" * 30, "12.5", "12.49999999999999999", "+2", "0.1000000000000002", "0.1000000000000001", ".05", "-0",
               "-0.5", "-2", "-2.01", "-13", "-" + "7" * 35]
    df = spark.createDataFrame([(v,) for v in reversed(ordered)], "v string")
    assert [r.v for r in df.orderBy(tx.descending_number(F.col("v"))).collect()] == ordered
    same = spark.createDataFrame([("1.50",), ("+01.5",), ("0",), ("-0.0",), ("1e5",), ("-",)], "v string")
    assert same.select(tx.descending_number(F.col("v")).alias("k")).distinct().count() == 3


def test_parse_coded_label(spark):
    def parse(label):
        r = _one(spark, tx.parse_coded_label(F.col("v")), label)
        return (r["disease_name"], list(r["disease_ids"]))

    assert parse("Pain [ICD-11: MG30-MG3Z]") == ("Pain", ["ICD11_MG30", "ICD11_MG3Z"])
    assert parse("Gout [ICD-11: FA25]") == ("Gout", ["ICD11_FA25"])
    assert parse("Rash") == ("Rash", ["ICD11_Rash"])
    assert parse("Mixed [ICD-11: 9Z53, 9Z1]") == ("Mixed", ["ICD11_9Z53, 9Z1"])
