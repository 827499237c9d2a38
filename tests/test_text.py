"""Text cleaning: whitespace, case, NA tokens and ASCII folding."""

from pyspark.sql import functions as F

from estrela.functions.text import (WHITESPACE
                                    )


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "s string").select(expr(F.col("s")).alias("r")).first()["r"]


def test_whitespace_is_what_python_strips():
    python_ws = {chr(i) for i in range(0x110000) if chr(i).isspace()}
    assert set(WHITESPACE) == python_ws
