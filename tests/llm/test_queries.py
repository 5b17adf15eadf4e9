"""Test the queries and pipeline on the sample corpus against pure-Python reference results."""

import html
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starmart.llm import queries
from tests.llm.support import (
    index_by_id,
    with_clashing_columns,
    create_documents_with_ids,
)
from tests.support import collect_multiset, get_physical_plan, read_table


@pytest.fixture(scope="module")
def corpus(folders) -> str:
    return folders["medium"]


@pytest.fixture(scope="module")
def texts(corpus) -> dict[int, str]:
    return {row["doc_id"]: row["text"] or "" for row in read_table(corpus, "documents")}


def normalize_text(text: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def find_contaminated_ids(corpus: str, texts: dict[int, str]) -> set[int]:
    benchmark_texts = [
        normalize_text(row["text"]) for row in read_table(corpus, "benchmark")
    ]
    return {
        n
        for n, text in texts.items()
        if any(map(normalize_text(text).__contains__, benchmark_texts))
    }


def labelled(corpus: str, **labels: int) -> set[int]:
    return {
        row["doc_id"]
        for row in read_table(corpus, "labels")
        if labels.items() <= row.items()
    }


def test_detects_licence_notices(spark, corpus, texts):
    licensed_df = queries.document_licences(spark, corpus).filter("licence IS NOT NULL")
    notice_pattern = re.compile(
        "(Licensed|licensed|Released) under|All rights reserved"
    )
    assert set(index_by_id(licensed_df)) == {
        n for n, text in texts.items() if notice_pattern.search(text)
    }


def test_quality_filter_drops_low_quality_and_keeps_clean_documents(spark, corpus):
    scores = index_by_id(queries.document_quality(spark, corpus))
    low_quality_kept = [scores[n].kept for n in labelled(corpus, quality=0)]
    clean_kept = [scores[n].kept for n in labelled(corpus, quality=1, toxic=0)]
    assert np.mean(low_quality_kept) < 0.05 and np.mean(clean_kept) > 0.97


def test_every_embedding_is_assigned_a_component(spark, corpus):
    components = index_by_id(queries.embedding_duplicates(spark, corpus), "vec_id")
    assert set(components) == {
        row["vec_id"] for row in read_table(corpus, "embeddings")
    }


def test_extracts_article_text_from_pages(spark, corpus):
    expected = []
    for page in read_table(corpus, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_multiset(queries.page_texts(spark, corpus)) == collect_multiset(
        expected
    )


def test_documents_with_benchmark_items_are_flagged(spark, corpus, texts):
    flagged_df = queries.benchmark_contamination(spark, corpus).filter("contaminated")
    assert set(index_by_id(flagged_df)) == find_contaminated_ids(corpus, texts) != set()


def test_exact_duplicates_share_a_class(spark, corpus, texts):
    classes = index_by_id(queries.document_duplicates(spark, corpus))
    assert len({(text, classes[n].class_id) for n, text in texts.items()}) == len(
        {*texts.values()}
    )


def test_chunk_checksums_match_token_ids(spark, corpus, texts, tokenizer):
    chunks = queries.packed_sequences(spark, corpus).collect()
    sequence_lengths = Counter()
    tokens_by_doc = {
        n: [*tokenizer.encode(texts[n], add_special_tokens=False).ids, 1] for n in texts
    }
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        token_ids = np.array(tokens_by_doc[chunk.doc_id], "<u4")
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start :][: chunk.length].tobytes()
        )
        assert (chunk.doc_tokens, chunk.offset) == (
            len(token_ids),
            sequence_lengths[chunk.sequence_id],
        )
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert (
        sequence_lengths.total()
        == sum(map(len, tokens_by_doc.values()))
        > 0.99 * 2048 * len(sequence_lengths)
    )


def test_language_model_beats_count_baseline_on_held_out_documents(
    spark, corpus, texts
):
    scores = index_by_id(queries.language_model_scores(spark, corpus))
    held_out = [scores[n] for n in texts if zlib.crc32(str(n).encode()) % 5 == 1]
    assert {row for row in scores.values() if row.held_out} == set(held_out)
    assert held_out[0].train_tokens == sum(
        r.n_tokens for r in scores.values() if not r.held_out
    )
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.9


def test_shard_metadata_matches_text_sizes_and_checksums(spark, corpus, texts):
    metadata_df = queries.document_shards(spark, corpus).select(
        "doc_id", "size", "text_crc32"
    )
    encoded = {n: text.encode() for n, text in texts.items()}
    assert collect_multiset(metadata_df) == collect_multiset(
        (n, len(t) + 8, zlib.crc32(t)) for n, t in encoded.items()
    )


def test_pipeline_drops_low_quality_duplicate_and_contaminated_documents(
    spark, corpus, texts
):
    packed_ids = {
        chunk.doc_id for chunk in corpus_pipeline.run(spark, corpus).collect()
    }
    low_quality_ids = labelled(corpus, quality=0)
    assert len({texts[n] for n in packed_ids}) == len(packed_ids) > 0.6 * len(texts)
    assert not packed_ids & find_contaminated_ids(corpus, texts) and len(
        packed_ids & low_quality_ids
    ) < 0.05 * len(low_quality_ids)


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, corpus, texts):
    clean_ids = labelled(corpus, quality=1, toxic=0) - find_contaminated_ids(
        corpus, texts
    )
    text_a, text_b, text_c = sorted(
        {texts[n] for n in clean_ids}, key=lambda t: (len(t), t)
    )[100:250:50]
    rows = [
        (1, None),
        (2, ""),
        (None, text_a),
        (3, text_b * 300),
        (4, text_c),
        (4, text_c),
        (5, text_c),
    ]
    docs_df = with_clashing_columns(
        create_documents_with_ids(spark, rows), "kept", "digest", "length", "coverage"
    )
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        filtered_df = stage(spark, docs_df, corpus)
        assert filtered_df.dtypes == docs_df.dtypes
        docs_df = spark.createDataFrame(filtered_df.toArrow())
    first_chunks_df = (
        packing_stage(spark, docs_df, corpus).filter("start = 0").select("doc_id")
    )
    assert collect_multiset(first_chunks_df) == collect_multiset([(None,), (3,), (4,)])


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_sends_small_arrow_batches_to_python(spark, corpus, name):
    session = spark.newSession()
    large_batches = session.sparkContext.accumulator(0)

    def count_large_batches(batches):
        for batch in batches:
            large_batches.add(int(batch.nbytes > 1.5 * 1024**2))
            yield batch

    # Generate 3 MB of synthetic text.
    docs_df = session.range(300, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat(concat('word ', 1000 + id, ' '), 1000) AS text"
    )
    original_conf = session.conf.getAll
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(
        session, docs_df.mapInArrow(count_large_batches, docs_df.schema), corpus
    )
    assert large_batches.value == 0
    assert "EvalPython" not in get_physical_plan(result_df)
    assert session.conf.getAll == original_conf


def test_empty_corpus_produces_no_sequences(spark, corpus, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        table = pq.read_table(f"{corpus}/{name}.parquet")
        pq.write_table(table.slice(0, 0), tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
