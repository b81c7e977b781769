"""The password here is made up for the test."""

from cabstand.llm.__main__ import build_parser, run
from tests.llm.corpora import documents


def test_scan_secrets_writes_redacted_output(spark, tmp_path):
    documents(spark, [(1, "use password=hunter2x here")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    command = f"scan-secrets --data {tmp_path} --output {tmp_path}/scanned"
    run(spark, build_parser().parse_args(command.split()))
    assert (
        spark.read.parquet(f"{tmp_path}/scanned").first().redacted
        == "use [SECRET] here"
    )
