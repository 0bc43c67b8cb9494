"""Test that operators that shuffle return the same rows after task retries and regardless of input order."""

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from clicktide.llm.line_dedup import drop_duplicate_lines
from clicktide.llm.mixing import mix_sources
from clicktide.llm.queries import round_robin_weights
from clicktide.llm.secret_scan import scan_secrets
from clicktide.llm.sharding import shuffle_into_shards
from clicktide.llm.simhash import drop_near_duplicates
from clicktide.llm.substring_dedup import drop_duplicate_passages
from clicktide.runtime import session_settings
from clicktide.sources.tables import read_table
from tests.llm.corpus import collect_dicts
from tests.support import tables_at

OPERATORS = {
    "documents": drop_near_duplicates,
    "passages": drop_duplicate_passages,
    "lines": drop_duplicate_lines,
    "secrets": lambda docs: scan_secrets(docs, repository="doc_id", owner="source"),
    "shards": lambda docs: shuffle_into_shards(docs, 5),
    "mix": lambda docs: mix_sources(docs, round_robin_weights(docs)).usage(),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_output_is_unaffected_by_task_retries_and_input_order(spark, tmp_path, name):
    docs = read_table(spark, tables_at("sf0.001"), "documents")
    docs.repartition(3).write.parquet(f"{tmp_path}/docs")
    failure_marker = tmp_path / "a-task-died"
    failing_doc_id = docs.agg(F.max("doc_id")).first()[0]

    def fail_first_attempt(texts: pa.Array, ids: pa.Array) -> pa.Array:
        if TaskContext.get().attemptNumber() == 0 and failing_doc_id in ids.to_pylist():
            failure_marker.touch()
            raise OSError("lost")
        return texts

    flaky_docs = spark.read.parquet(f"{tmp_path}/docs").withColumn(
        "text", F.arrow_udf(fail_first_attempt, "string")("text", "doc_id")
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        actual = collect_dicts(OPERATORS[name](flaky_docs).orderBy("doc_id"))
    assert failure_marker.exists()
    assert actual == collect_dicts(OPERATORS[name](docs).orderBy("doc_id"))
