from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from corpus_pipeline import STAGES
from farehouse.llm.queries import toxicity_scores
from tests.builders import values
from tests.llm.corpora import documents, make_edge_case_docs_df, read_docs
from tests.llm.test_packing import assert_all_ids_once, sequence_sizes
from tests.llm.test_simhash import reference_simhash_rows


@pytest.fixture(scope="module")
def finished(spark, small_dir, tmp_path_factory):
    """Fail a run at the mixing stage, resume it, and return its work directory and output rows."""
    work_dir = tmp_path_factory.mktemp("pipeline")

    def fail_while_writing(spark, docs, sf_dir):
        return docs.filter("assert_true(doc_id < 0, 'stopped for the test') is null")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline, "STAGES", [*STAGES[:3], ("mixing", fail_while_writing)]
        )
        with pytest.raises(Exception, match="stopped for the test"):
            corpus_pipeline.run(spark, small_dir, str(work_dir))
        completed_stage_stubs = [(name, None) for name, _ in STAGES[:3]]
        patch.setattr(corpus_pipeline, "STAGES", completed_stage_stubs + STAGES[3:])
        return work_dir, corpus_pipeline.run(spark, small_dir, str(work_dir)).collect()


def test_each_stage_consumes_previous_stage_output(spark, small_dir, finished):
    work_dir, chunks = finished

    def read_checkpoint(stage: str) -> list[tuple]:
        attempt = (work_dir / stage / "_finished").read_text()
        return sorted(
            values(
                spark.read.parquet(str(work_dir / stage / attempt)), "doc_id", "text"
            )
        )

    toxic_ids = set(
        values(toxicity_scores(spark, small_dir).filter("predicted = 1"), "doc_id")
    )
    clean_docs = sorted(doc for doc in read_docs(small_dir) if doc[0] not in toxic_ids)
    assert toxic_ids and read_checkpoint("toxicity") == clean_docs

    deduped = sorted({text: (doc_id, text) for doc_id, text in clean_docs}.values())
    assert len(deduped) < len(clean_docs) and read_checkpoint("exact_dedup") == deduped

    root_ids = {component for _, _, component, _ in reference_simhash_rows(deduped)}
    assert read_checkpoint("simhash_near_dedup") == [
        doc for doc in deduped if doc[0] in root_ids
    ]

    mixed = read_checkpoint("mixing")
    assert {doc_id for doc_id, _ in mixed} < root_ids and max(
        Counter(mixed).values()
    ) > 1
    assert_all_ids_once(chunks, mixed)
    assert sequence_sizes(chunks)


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, small_dir, name, stage):
    docs = make_edge_case_docs_df(spark)
    result_df = stage(spark, docs, small_dir)
    assert result_df.count() > 0 and (
        name == "packing" or result_df.dtypes == docs.dtypes
    )
    assert stage(spark, documents(spark, []), small_dir).collect() == []


def test_rejects_work_dir_when_input_has_changed(spark, tmp_path, monkeypatch):
    def run_pipeline() -> list[int]:
        return values(
            corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "work")), "doc_id"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs, sf_dir: docs)]
    )
    for name in ("documents", "labels"):
        pq.write_table(pa.table({"doc_id": [1]}), tmp_path / f"{name}.parquet")
    assert run_pipeline() == run_pipeline() == [1]
    pq.write_table(pa.table({"doc_id": [1, 2, 3]}), tmp_path / "documents.parquet")
    with pytest.raises(ValueError, match="other input"):
        run_pipeline()
