"""Registry field cleaning."""

from pyspark.sql import functions as F

from namelink.functions import cleaning as C


def one(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_state(spark):
    assert one(spark, C.clean_state, ["ma", "Mass.", "New York", "N.Y.", None, " CT", "nan"]) == [
        "MA", "MA", "NE", "N.Y.", None, "CT", "NA"]


def test_zip(spark):
    assert one(spark, C.clean_zip, ["02169", "02169-1234", "021691234", "MA 02169", "2169", None]) == [
        "02169", "02169-1234", "02169", "02169", None, None]


def test_identifier(spark):
    assert one(spark, C.clean_identifier, ["12345.0", "No. 00123", "12-345", "pending", None, "١٢٣"]) == [
        "12345", "00123", "12", None, None, None]


def test_strip(spark):
    assert one(spark, C.strip_strings, ["\t(555) 010-0000  ", "  ", None, "a  b"]) == [
        "(555) 010-0000", "", None, "a  b"]


def test_nullify(spark):
    assert one(spark, C.nullify_tokens, ["nan", "NaN", "None", "NA", "<NA>", "Nancy", " nan", "NAN", None]) == [
        None, None, None, None, None, "Nancy", " nan", "NAN", None]


def test_clean_registry_order(spark):
    # 130 letters of city are cut to 120; a state of 'nan' ends NULL after extraction.
    city = "x" * 130
    df = spark.createDataFrame(
        [(1, 2, " Life ", "12345.0", "Acorn", "1 Main", city, " nan", "2169", "\t555\t", None)],
        "file_id long, row_idx long, company_type string, naic string, company string, address string, "
        "city string, state string, zip string, phone string, update_dt date",
    )
    r = C.clean_registry_columns(df).first()
    assert r["company_type"] == "Life"
    assert r["naic"] == "12345"
    assert r["city"] == "x" * 120
    assert r["state"] is None
    assert r["zip"] is None
    assert r["phone"] == "555"


def test_zip_padding_option(spark):
    df = spark.createDataFrame([("2169",), ("02169",), ("123",), ("12",)], "v string")
    got = [r[0] for r in df.select(C.clean_zip(F.col("v"), pad_numeric=True)).collect()]
    assert got == ["02169", "02169", "00123", None]


def test_conform_schema(spark):
    from pyspark.sql.types import StringType, StructField, StructType

    df = spark.createDataFrame([("a", "b", "x")], "Company string, city string, extra string")
    target = StructType([StructField("company", StringType()), StructField("phone", StringType()),
                         StructField("city", StringType())])
    out = C.conform_schema(df, target, {"Company": "company"})
    assert out.columns == ["company", "phone", "city"] and tuple(out.first()) == ("a", None, "b")
