"""Test that each corpus pipeline stage processes the full output of the previous stage."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

from corpus_pipeline import STAGES, run
from signalwatch.llm.corpus import DOCUMENT_COLUMNS, read_documents, read_labels
from signalwatch.llm.packing import assemble_sequences, chunk_documents, plan_packing
from signalwatch.llm.staging import materialize
from signalwatch.llm.tokens import TOKEN_ID_DTYPE
from signalwatch.sources.tables import table_path
from signalwatch.tuning import briefly_set
from tests.llm.texts import random_text


@pytest.fixture
def corpus(documents):
    def create_df(rows: list[tuple]):
        df = documents(rows, ("doc_id", "text", "source"))
        return df.withColumns(
            {"lang": lit("en"), "n_chars": length("text").cast("long")}
        )

    return create_df


def test_each_stage_applies_its_transformation(spark, sample_dir):
    stage_dfs = [read_documents(spark, sample_dir)]
    for _, stage in STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    _, filtered, line_deduped, near_deduped, mixed, packed = (
        df.collect() for df in stage_dfs
    )

    accepted_ids = {row.doc_id for row in filtered}
    labels = read_labels(spark, sample_dir).collect()
    assert sum(
        row.quality == (row.doc_id in accepted_ids) for row in labels
    ) >= 0.98 * len(labels)
    lines = [line for row in line_deduped for line in row.text.split("\n")]
    assert (
        len(lines)
        == len(set(lines))
        > 0.8 * sum(row.text.count("\n") for row in filtered)
    )
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert set(mixed) <= set(near_deduped) <= set(line_deduped)
    word_counts = [
        sum(len(row.text.split()) for row in rows) for rows in (near_deduped, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.01)
    first_chunks = (row for row in packed if row.piece == 0)
    assert Counter(row.doc_id for row in first_chunks) == Counter(
        row.doc_id for row in mixed
    )


@pytest.mark.parametrize(
    ("stage", "ids"),
    [
        ("quality_classifier", [None, 1, 2, 3, 3, 4, 5]),
        ("line_dedup", [None, 1, 2, 3, 3, 5]),
        ("simhash_near_dedup", [None, 1, 3, 5]),
        ("source_mixing", [None, None, 3, 3, 4, 4, 5]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, corpus, tmp_path, stage, ids):
    long_text = random_text(random.Random(0), 30_000)
    rows = [
        (None, "no id", None),
        (1, None, "a"),
        (2, "", "a"),
        (3, "copy", "a"),
        (3, "copy", "a"),
    ]
    df = corpus([*rows, (4, "copy", None), (5, long_text, "b")])
    df.write.parquet(table_path(str(tmp_path), "documents"))
    labels = spark.createDataFrame([(3, 1), (5, None)], "doc_id long, quality int")
    labels.write.parquet(table_path(str(tmp_path), "labels"))
    result = dict(STAGES)[stage](spark, df, str(tmp_path))
    assert tuple(result.columns) == DOCUMENT_COLUMNS
    assert Counter(row.doc_id for row in result.collect()) == Counter(ids)


def test_line_dedup_reassembles_text_once(spark, corpus, tmp_path, capsys):
    df = materialize(corpus([(1, "one\ntwo", "a"), (2, "two", "a")]))
    dict(STAGES)["line_dedup"](spark, df, str(tmp_path)).explain()
    assert capsys.readouterr().out.count("array_join(") == 1


@pytest.mark.parametrize("stage", ["simhash_near_dedup", "source_mixing"])
def test_row_selection_shuffles_text_once(spark, corpus, tmp_path, capsys, stage):
    df = materialize(corpus([(1, "one", "a"), (2, "two", "b")]))
    selected_df = dict(STAGES)[stage](spark, df, str(tmp_path))
    with briefly_set(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        selected_df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert (
        sum(
            " row#" in columns or " valueSet#" in columns for columns in exchange_inputs
        )
        == 1
    )


def test_sequences_can_be_assembled_from_final_stage_output(spark, corpus, tmp_path):
    df = corpus(
        [
            (1, random_text(random.Random(0), 3_000), "a"),
            (2, "short", "a"),
            (3, None, "b"),
        ]
    )
    packed = materialize(STAGES[-1][1](spark, df, str(tmp_path)))
    sequences = {
        row.sequence_id: row.token_ids for row in assemble_sequences(packed).collect()
    }
    itemsize = TOKEN_ID_DTYPE.itemsize
    unpacked = {
        (row.doc_id, row.piece): sequences[row.sequence_id][row.offset * itemsize :][
            : row.length * itemsize
        ]
        for row in packed.collect()
    }
    chunks = chunk_documents(df).collect()
    assert unpacked == {(row.doc_id, row.piece): row.token_ids for row in chunks}
    assert Counter(packed.drop("token_ids").collect()) == Counter(
        plan_packing(df).collect()
    )


def test_empty_input_returns_no_sequences(spark, sample_dir, tmp_path):
    for name, reader in {"documents": read_documents, "labels": read_labels}.items():
        reader(spark, sample_dir).limit(0).write.parquet(
            table_path(str(tmp_path), name)
        )
    assert run(spark, str(tmp_path)).isEmpty()
