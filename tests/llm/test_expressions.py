from __future__ import annotations

from pyspark.sql import functions as F

from corater.llm.expressions import ascii_lower
from corater.sources.tables import create_small_table
from tests.comparison import assert_rows


def test_lowercases_only_ascii_letters(spark):
    texts = [
        None,
        "",
        "@AZ[`az{",
        "ÉCOLE İSTANBUL ΟΔΟΣ",
        "\u212a K",
        "A😀B\nC\x00É",
        "é" * 200_000 + "Q" * 200_000,
    ]
    result = create_small_table(
        spark, enumerate(texts), "id long, text string"
    ).withColumn("text", ascii_lower(F.col("text")))
    assert_rows(
        result,
        [(i, text and text.encode().lower().decode()) for i, text in enumerate(texts)],
    )
