import pytest

import corpus_pipeline
from shopstrata.llm.progress import CheckpointStore
from shopstrata.operators.frames import derive
from tests.llm.support import write_corpus
from tests.support import sorted_rows


def test_failed_pipeline_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    input_dir = str(write_corpus(tmp_path, ["a", "b"]))
    work_dir = tmp_path / "work"
    started_stages = []

    def patch_stages(**text_exprs):
        def make_stage(name):
            def apply(spark, docs, corpus_dir):
                started_stages.append(name)
                return derive(docs, text=text_exprs[name])

            return name, apply

        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(map(make_stage, text_exprs))
        )

    patch_stages(
        first="upper(text)", second="IF(doc_id = 1, raise_error('no space left'), text)"
    )
    with pytest.raises(Exception, match="no space left"):
        corpus_pipeline.run(spark, input_dir, str(work_dir))
    assert [entry.name for entry in work_dir.iterdir() if entry.is_dir()] == ["first"]

    patch_stages(first="upper(text)", second="text || '!'")
    for _ in range(2):
        assert sorted_rows(corpus_pipeline.run(spark, input_dir, str(work_dir))) == [
            (0, "A!"),
            (1, "B!"),
        ]
    assert started_stages == ["first", "second", "second"]


def test_empty_checkpoint_preserves_columns(spark, tmp_path):
    store = CheckpointStore(
        spark, str(tmp_path / "work"), str(write_corpus(tmp_path, []))
    )
    checkpoint_df = store.completed("nothing", lambda: spark.range(0).toDF("doc_id"))
    assert checkpoint_df.columns == ["doc_id"] and checkpoint_df.isEmpty()


def test_rejects_checkpoints_from_different_input(spark, tmp_path):
    work_dir = str(tmp_path / "work")
    CheckpointStore(spark, work_dir, str(write_corpus(tmp_path, ["a"])))
    with pytest.raises(FileExistsError, match="other input files"):
        CheckpointStore(
            spark, work_dir, str(write_corpus(tmp_path, ["a", "one more document"]))
        )


def test_rejects_work_dir_with_unrelated_files(spark, tmp_path):
    input_dir = str(write_corpus(tmp_path, ["a"]))
    with pytest.raises(FileExistsError, match="no results of this job"):
        CheckpointStore(spark, input_dir, input_dir)
