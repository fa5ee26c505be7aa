from collections import Counter

import pytest

import corpus_pipeline
from tests.compare import assert_rows_equal
from tests.llm import corpus
from tests.llm.corpus import make_df, generate_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, library_encode):
    passage = generate_text(1, 60)
    clean_texts = {doc_id: generate_text(doc_id, 40) for doc_id in range(10, 30)}
    clean_texts |= {
        1: f"{generate_text(2, 50)}\n{passage}",
        2: generate_text(3, 20_000),
        None: generate_text(4, 40),
    }
    texts = clean_texts | {
        3: generate_text(3, 19_000),
        4: f"{generate_text(5, 50)} {passage}",
        5: passage,
        6: "buy " * 50,
        7: None,
        8: "",
    }
    rows = [
        (
            doc_id,
            text,
            None,
            ("web", "books", None)[(doc_id or 0) % 3],
            text and len(text) or None,
        )
        for doc_id, text in texts.items()
    ]
    docs_df = corpus.with_conflicting_columns(
        make_df(spark, rows + rows[:2], DOCUMENTS_SCHEMA), "kept", "size"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    tokens_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    corpus.assert_conflicting_columns_preserved(tokens_df)

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    filtered_counts, deduped_counts, _, mixed_counts = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs[:-1]
    )
    assert filtered_counts == Counter([*clean_texts, 10, 11, 3, 4, 5])
    assert deduped_counts == Counter([*clean_texts, 4, 5])
    retained_texts = clean_texts | {4: f"{generate_text(5, 50)} "}
    expected = [(doc_id, text, len(text)) for doc_id, text in retained_texts.items()]
    assert_rows_equal(stage_dfs[2].select("doc_id", "text", "n_chars"), expected)
    assert mixed_counts.keys() == retained_texts.keys() and set(
        mixed_counts.values()
    ) == {1, 2}

    ordered_rows = tokens_df.orderBy("mix_file", "mix_row").collect()
    assert Counter(row.doc_id for row in ordered_rows) == mixed_counts
    assert len({(row.mix_file, row.mix_row) for row in ordered_rows}) == len(
        ordered_rows
    )
    assert all(
        row.round_trips and row.ids == library_encode(retained_texts[row.doc_id])
        for row in ordered_rows
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, name, stage):
    assert stage(spark, make_df(spark, [], DOCUMENTS_SCHEMA), "").collect() == []
