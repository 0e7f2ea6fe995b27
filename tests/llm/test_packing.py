import cProfile
import pstats
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from priceflow.llm import tokens
from priceflow.llm.cutting_stock import plan_patterns, solve_relaxation
from priceflow.llm.packing import (
    assemble_sequences,
    pack_pieces,
    tokenize_pieces,
    tokenizer_file,
)
from priceflow.llm.queries import TOKENIZER, packed_pieces
from priceflow.llm.tokens import Encoder
from tests.llm.corpus import documents, generate_text, read_rows, with_clashing_columns
from tests.support import collect_sorted_rows, get_sample_dir

CHUNK_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        *" \n\t.,'\xa0\x85\u2003\u3000\u1680\x1cé1àß语",
        "  ",
        "word",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
)


@cache
def tokenizer(name: str = TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file(name)))


@cache
def encoder(name: str) -> Encoder:
    return Encoder(tokenizer_file(name).read_text(encoding="utf-8"))


def encode_text(text: str | None) -> np.ndarray:
    return np.array(
        [*tokenizer().encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )


def assert_valid_packing(
    chunks: list[tuple], rows: list[tuple], capacity: int
) -> float:
    """Assert that each input token is in exactly one chunk and sequences have no gaps. Return the padding ratio."""
    ids = {doc_id: encode_text(text) for doc_id, text in rows}
    copies = Counter(doc_id for doc_id, _ in rows)
    coverage = {
        doc_id: np.zeros(len(token_ids), int) for doc_id, token_ids in ids.items()
    }
    sequence_lengths = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, sequence_id, offset in sorted(
        chunks, key=lambda chunk: chunk[-2:]
    ):
        assert (checksum, doc_tokens) == (
            zlib.crc32(ids[doc_id][start : start + length]),
            len(ids[doc_id]),
        )
        assert length > 0 and offset == sequence_lengths[sequence_id]
        coverage[doc_id][start : start + length] += 1
        sequence_lengths[sequence_id] += length
    assert all((coverage[doc_id] == copies[doc_id]).all() for doc_id in ids)
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return 1 - sum(sequence_lengths.values()) / (capacity * len(sequence_lengths))


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=3), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoder_matches_reference_tokenizer(name, texts):
    ids, offsets = encoder(name).encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    expected = [
        tokenizer(name).encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(
            EDGE_CASE_FRAGMENTS | st.sampled_from("\n\r#|<@-×÷ÿωЯ\u0301"), max_size=12
        ).map("".join),
        max_size=4,
    )
)
def test_encoder_matches_reference_on_punctuation_newlines_and_duplicates(texts):
    texts = [*texts, "end\n\n", "start", *texts]
    ids, offsets = encoder(TOKENIZER).encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        encode_text(text)[:-1].tolist() for text in texts
    ]


def test_uncached_words_are_batch_encoded():
    words = list(map("".join, product("abcdeéfghi", repeat=4)))
    text = "".join(f" {word}, {word}***\n{word}" for word in words)
    cold_encoder = Encoder(tokenizer().to_str())
    profile = cProfile.Profile()
    ids, _ = profile.runcall(cold_encoder.encode, pa.array([text.encode()]))
    assert ids.tolist() == encode_text(text)[:-1].tolist()
    assert pstats.Stats(profile).total_calls < len(words) / 4


@pytest.mark.parametrize("added", [[], ["ab"], ["a#b", "é!"]])
def test_encoder_matches_reference_with_added_tokens_and_cache_eviction(
    monkeypatch, added
):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 2000)
    extended_tokenizer = Tokenizer.from_str(tokenizer().to_str())
    extended_tokenizer.add_tokens(added)
    small_cache_encoder = Encoder(extended_tokenizer.to_str())
    for seed in (1, 2, 1, 3, 2):
        text = f"{generate_text(seed, 200)} cabs\n\na#b café!"
        ids, _ = small_cache_encoder.encode(pa.array([text.encode()]))
        assert (
            ids.tolist()
            == extended_tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_generated_patterns_beat_first_fit():
    # First-fit decreasing needs 1,100 sequences for this histogram; the optimum is 900.
    demand = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert sum(
        pattern_count for pattern_count, _ in solve_relaxation(demand, 100, 0)
    ) == pytest.approx(900, abs=0.01)
    assert plan_patterns(demand, 100) == {(51, 26, 23): 600, (27, 27, 23, 23): 300}


@settings(max_examples=100, deadline=None)
@given(
    st.dictionaries(
        st.integers(1, 40), st.integers(0, 9) | st.integers(0, 10**11), max_size=15
    )
)
def test_planned_patterns_meet_demand_exactly(demand):
    allocated = Counter()
    for pattern, pattern_count in plan_patterns(demand, 40).items():
        assert sum(pattern) <= 40
        allocated.update(
            {
                length: count * pattern_count
                for length, count in Counter(pattern).items()
            }
        )
    assert allocated == Counter(demand)


def test_packing_edge_case_rows_is_independent_of_partitioning(spark):
    rows = [
        (1, None),
        (2, ""),
        *[(3, generate_text(1, 20))] * 3,
        (None, "no id"),
        (4, generate_text(2, 50_000)),
    ]
    chunks = tokenize_pieces(
        with_clashing_columns(documents(spark, rows)), tokenizer_file(TOKENIZER), 64
    )
    packed_rows = collect_sorted_rows(pack_pieces(chunks, 64), *CHUNK_COLUMNS)
    assert assert_valid_packing(packed_rows, rows, 64) < 0.01
    assert (
        collect_sorted_rows(pack_pieces(chunks.repartition(3), 64), *CHUNK_COLUMNS)
        == packed_rows
    )


@pytest.mark.parametrize(("max_padding", "sequences"), [(0.05, 45), (1, 80)])
def test_splits_chunks_only_when_padding_exceeds_limit(spark, max_padding, sequences):
    rows = [(doc_id, " ".join([str(doc_id)] * 8)) for doc_id in range(80)]
    packed_df = pack_pieces(
        tokenize_pieces(documents(spark, rows), tokenizer_file(TOKENIZER), 16),
        16,
        max_padding,
    )
    assert assert_valid_packing(
        collect_sorted_rows(packed_df, *CHUNK_COLUMNS), rows, 16
    ) == 1 - 80 * 9 / (16 * sequences)


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    def serialize_ids(*ids: int) -> bytes:
        return np.array(ids, "<u4").tobytes()

    rows = [
        (0, 2, 1, serialize_ids(3)),
        (0, 0, 2, serialize_ids(1, 2)),
        (1, 0, 2, serialize_ids(4, 5)),
    ]
    packed_df = spark.createDataFrame(
        rows, "sequence_id bigint, offset bigint, length bigint, ids binary"
    )
    expected = [
        (0, 3, serialize_ids(1, 2, 3, 9, 9, 9, 9, 9)),
        (1, 2, serialize_ids(4, 5)),
    ]
    assert collect_sorted_rows(assemble_sequences(packed_df, 8, pad_id=9)) == expected


def test_sample_corpus_packs_with_low_padding_ratio(spark):
    data_dir = get_sample_dir("sf0.01")
    rows = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    assert (
        assert_valid_packing(
            collect_sorted_rows(packed_pieces(spark, data_dir)), rows, 1024
        )
        < 0.005
    )
