from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from corater.llm.__main__ import main


def test_writes_report_and_fails_if_output_exists(
    spark, odd_corpus, odd_docs, tmp_path
):
    args = ["packed_pieces", odd_corpus, str(tmp_path / "report")]
    main(args)
    with pytest.raises(AnalysisException, match="already exists"):
        main(args)
    assert spark.read.parquet(args[-1]).filter("start = 0").count() == odd_docs.count()
