import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from farehouse import runtime
from farehouse.llm import frames
from farehouse.llm.line_dedup import BOUNDARY, LineChunker, remove_repeated_chunks
from farehouse.llm.queries import line_deduplicated_documents
from farehouse.sources.datasets import read_table
from tests.llm.made_up import create_dataframe, generate_text, with_clashing_columns

CHUNKERS = [LineChunker(), LineChunker(min_lines=4, mean_lines=3)]


def generate_lines(rng: random.Random, count: int) -> list[str]:
    return [generate_text(rng, 6, "él") for _ in range(count)]


def dedup_lines_brute_force(texts: list[str], min_lines: int = 2) -> list[str]:
    """Remove previously seen runs of lines from the texts, without rolling hashes or chunking."""
    seen, results = set(), []
    for text in texts:
        lines, removed_indices = text.encode().split(b"\n"), set()
        nonblank_indices = [n for n, line in enumerate(lines) if line.strip()]
        for indices in zip(*(nonblank_indices[offset:] for offset in range(min_lines))):
            if (window := tuple(lines[n] for n in indices)) in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        results.append(
            b"\n".join(
                line for n, line in enumerate(lines) if n not in removed_indices
            ).decode()
        )
    return results


def get_chunk_bounds(chunker: LineChunker, lines: list[str]) -> list[tuple[int, int]]:
    windows = chunker.roll(["\n".join(lines).encode()])
    is_chunk_end = windows.follower == BOUNDARY
    return list(
        zip(
            windows.start[np.roll(is_chunk_end, 1)],
            windows.end[is_chunk_end],
            strict=True,
        )
    )


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(0)
    passages = [generate_lines(rng, size) for size in (30, 12, 5, 1)] + [
        ["", " "],
        ["same"] * 9,
    ]
    return [
        "\n".join(
            line
            for _ in range(4)
            for line in rng.choice([generate_lines(rng, 3), rng.choice(passages)])
        )
        for _ in range(120)
    ]


@pytest.mark.parametrize("chunker", CHUNKERS)
def test_boundaries_are_shift_resistant_and_chunks_cover_text(chunker):
    rng = random.Random(1)
    passage = generate_lines(rng, 200)
    stable_spans = set(get_chunk_bounds(chunker, passage)[1:])
    assert 100 < len(stable_spans) * chunker.mean_lines < 300
    for shift in range(1, 9):
        spans = get_chunk_bounds(chunker, generate_lines(rng, shift) + passage)
        assert stable_spans <= {(start - shift, end - shift) for start, end in spans}
        assert (spans[0][0], spans[-1][1]) == (0, 200 + shift)
        assert {end - start for (_, end), (start, _) in pairwise(spans)} == {
            chunker.min_lines - 1
        }
        assert min(end - start for start, end in spans) >= chunker.min_lines


def test_removes_entire_duplicate_passage_at_any_length_and_position(spark):
    rng, texts, expected = random.Random(2), [], []
    for size in range(2, 20):
        passage = generate_lines(rng, size)
        for position in range(5):
            unique_lines = generate_lines(rng, 4)
            texts.append(
                "\n".join(unique_lines[:position] + passage + unique_lines[position:])
            )
            deduplicated_row = "\n".join(unique_lines), size, [(position, size)]
            expected.append(deduplicated_row if position else (texts[-1], 0, []))
    result_df = remove_repeated_chunks(create_dataframe(spark, enumerate(texts)))
    assert [row[1:] for row in sorted(result_df.collect())] == expected


@pytest.mark.parametrize("chunker", CHUNKERS)
def test_deduplicates_overlapping_excerpts_and_periodic_lines(spark, chunker):
    rng = random.Random(3)
    source = generate_lines(rng, 300)
    excerpts = [source[rng.randrange(300) :][: rng.randrange(25)] for _ in range(60)]
    periodic_runs = [
        generate_lines(rng, period) * repeats
        for period in (1, 2, 5)
        for repeats in (2, 3, 11)
    ]
    texts = [
        rng.choice(["\n", "\n \n"]).join(lines) for lines in excerpts + periodic_runs
    ]
    result_df = remove_repeated_chunks(
        create_dataframe(spark, enumerate(texts)), chunker
    )
    expected = dedup_lines_brute_force(texts, chunker.min_lines)
    assert [row.text for row in sorted(result_df.collect())] == expected


def test_matches_sequential_deduplication(spark, texts):
    result_df = remove_repeated_chunks(
        create_dataframe(spark, enumerate(texts)).repartition(4)
    )
    rows = sorted(result_df.collect())
    assert [row.text for row in rows] == dedup_lines_brute_force(texts)
    assert sum(row.removed_lines for row in rows) > 1000


def test_query_matches_brute_force_on_sample_documents(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").orderBy("doc_id").collect()
    rows = sorted(line_deduplicated_documents(spark, sample_dir).collect())
    assert [row.text for row in rows] == dedup_lines_brute_force(
        [doc.text for doc in docs]
    )


def test_handles_hash_collisions_with_broadcast_disabled(spark, texts, monkeypatch):
    class CollidingHashChunker(LineChunker):
        def line_hash(self, line):
            return len(line) % 2

    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(frames, "HOT_KEYS", 4)
    result_df = remove_repeated_chunks(
        create_dataframe(spark, enumerate(texts)), CollidingHashChunker()
    )
    assert [row.text for row in sorted(result_df.collect())] == dedup_lines_brute_force(
        texts
    )


def test_handles_edge_cases_and_column_name_collisions(spark):
    long_text = "\n".join(f"line {n}" for n in range(60_000))
    unchanged = [
        (1, None),
        (2, ""),
        (3, "one"),
        (4, "one"),
        (5, "\n\n"),
        (6, "\n\n"),
        (7, long_text),
    ]
    unchanged += [(8, "a\n\nb")] * 2 + [(None, "c\r\nd"), (9, "c\nd")]
    changed = [(10, long_text), (9, "\na\n\nb\n "), (11, "c\r\nd"), (11, "c\r\nd")]
    docs = with_clashing_columns(
        create_dataframe(spark, unchanged + changed), "doc spans removed_lines"
    )
    result_df = remove_repeated_chunks(docs)
    assert result_df.columns == [*docs.columns, "removed_chunks"]
    expected = [(*row, 0) for row in unchanged] + [(10, "", 60_000), (9, "\n ", 3)]
    expected += [(11, "", 2)] * 2
    actual = result_df.select("doc_id", "text", "removed_lines", "spans").collect()
    assert Counter(actual) == Counter((*row, "mine") for row in expected)


def test_handles_empty_input(spark):
    assert remove_repeated_chunks(create_dataframe(spark, [])).collect() == []
