"""Test the CLI for the corpus jobs."""

from shoptrail.llm.__main__ import main
from tests.comparison import query


def test_writes_output_to_folder_named_after_job(spark, corpus_dir, tmp_path):
    main(["fingerprints", corpus_dir, str(tmp_path)])
    from_clause = f"documents JOIN '{tmp_path}/fingerprints/*.parquet' USING (doc_id)"
    result = query(
        corpus_dir,
        f"SELECT count(*), count(DISTINCT (text, fingerprint)) FROM {from_clause}",
    )
    assert result == query(
        corpus_dir, "SELECT count(*), count(DISTINCT text) FROM documents"
    )
