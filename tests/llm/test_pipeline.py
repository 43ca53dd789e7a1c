import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from barlake.llm.piece_model import read_piece_model
from barlake.llm.pieces import decode
from barlake.llm.surrogates import SECRET_CONFIG_KEY
from barlake.session import temporary_default_conf
from tests.llm.support import replace_random_words, random_text
from tests.support import collect_sorted_rows

# A fictitious email address.
MAIL = "jo@mail.example.com"


@pytest.fixture(autouse=True)
def secret(spark):
    with temporary_default_conf(spark, SECRET_CONFIG_KEY, "made up for the test"):
        yield


def write_corpus(corpus_dir, docs=(), labels=(), items=()):
    def write_table(name, rows, **types):
        rows = [dict(zip(types, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(types)), corpus_dir / f"{name}.parquet"
        )

    long_type, string_type = pa.int64(), pa.string()
    rows = [
        (doc_id, text, len(text) if text else None, "extra") for doc_id, text in docs
    ]
    write_table(
        "documents",
        rows,
        doc_id=long_type,
        text=string_type,
        n_chars=long_type,
        surrogates=string_type,
        row=string_type,
    )
    write_table("labels", labels, doc_id=long_type, toxic=pa.int32())
    write_table("benchmark", items, item_id=long_type, text=string_type)
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean = [(i, random_text(i)) for i in range(100)] + [
        (100, None),
        (101, ""),
        (None, random_text(102)),
    ]
    # "Snarkle" is a made-up insult.
    toxic = [
        (i, f"{random_text(i, 40)} snarkle {random_text(i + 500, 40)} snarkle")
        for i in range(200, 230)
    ]
    dirty = [
        (1, random_text(1)),
        (300, replace_random_words(random_text(2), 1, 0)),
        (301, random_text(900, 60)),
        (302, f"Write to {MAIL} soon."),
    ]
    labels = [(i, 0) for i in range(80)] + [(i, 1) for i in range(200, 220)]
    result = corpus_pipeline.run(
        spark,
        write_corpus(
            tmp_path, clean + toxic + dirty, labels, [(1, random_text(900, 25))]
        ),
    )

    assert result.columns == [
        "doc_id",
        "n_chars",
        "surrogates",
        "row",
        "token_ids",
        "n_tokens",
    ]
    *clean_rows, (pii_doc_id, masked_text), null_id_row = collect_sorted_rows(
        decode(result, read_piece_model()), "doc_id", "text"
    )
    assert [*clean_rows, null_id_row] == clean
    assert pii_doc_id == 302
    assert (
        masked_text.startswith("Write to ")
        and "@" in masked_text
        and MAIL not in masked_text
    )


def test_failed_job_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    started_stages = []

    def make_stage(name, condition):
        def filter_docs(spark, docs, corpus_dir):
            started_stages.append(name)
            return docs.where(condition)

        return name, filter_docs

    input_dir = write_corpus(tmp_path, [(i, random_text(i)) for i in range(4)])
    output_dir = str(tmp_path / "output")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_stage("first", "doc_id > 0"), make_stage("second", "int(text) > 0")],
    )
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        corpus_pipeline.run_with_checkpoints(spark, input_dir, output_dir)
    corpus_pipeline.STAGES[1] = make_stage("second", "doc_id < 3")
    for _ in range(2):
        assert collect_sorted_rows(
            corpus_pipeline.run_with_checkpoints(spark, input_dir, output_dir), "doc_id"
        ) == [(1,), (2,)]
    assert started_stages == ["first", "second", "second"]


def test_cli_rejects_default_secret(spark, monkeypatch, capsys):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda name: spark)
    spark.conf.unset(SECRET_CONFIG_KEY)
    with pytest.raises(SystemExit):
        corpus_pipeline.main(["--corpus", "unread", "--output", "unwritten"])
    assert SECRET_CONFIG_KEY in capsys.readouterr().err


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).count() == 0
