import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm import simple8b, token_files
from riskloom.llm.texts import Ragged
from riskloom.llm.tokenizing import ByteLevelTokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, sort_by_id, documents, generate_text

INTS_NEAR_POWERS_OF_TWO = st.builds(
    lambda bits, offset: max(2**bits - offset, 0), st.integers(0, 32), st.integers(1, 3)
)
RUNS = st.lists(
    st.tuples(INTS_NEAR_POWERS_OF_TWO, st.sampled_from([1, 1, 2, 7, 61, 250])),
    max_size=12,
)


def encode_unchunked(tokenizer: ByteLevelTokenizer, texts: list) -> list[list[int]]:
    reference_tokenizer = Tokenizer.from_str(tokenizer.definition)
    reference_tokenizer.encode_special_tokens = True
    return [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


@settings(deadline=None)
@given(RUNS, st.sampled_from([1, 5, 256, 1024]))
def test_simple8b_round_trips_arbitrary_ids(runs, block_size):
    ids = [value for value, count in runs for _ in range(count)]
    encoded = simple8b.encode(np.array(ids, np.uint32), block_size)
    assert simple8b.decode(encoded).tolist() == ids
    assert len(encoded.packed) == -(-len(ids) // block_size)


def test_simple8b_packs_maximum_ids_per_word():
    assert simple8b.encode(np.zeros(240, np.uint32)).words.tolist() == [0]
    encoded = simple8b.encode(np.array([1, 2, 3, 30_000]))
    assert encoded.words.tolist() == [12 << 60 | 30_000 << 45 | 3 << 30 | 2 << 15 | 1]


def test_simple8b_escapes_outlier_instead_of_increasing_bit_width():
    encoded = simple8b.encode(np.array([1] * 5 + [50_000] + [1] * 24))
    assert encoded.packed.tolist() == [1]
    assert encoded.words.tolist() == [
        3 << 60 | 3 << 10 | sum(1 << 2 * slot for slot in range(30)),
        50_000,
    ]


def test_cached_word_encoding_matches_unchunked_encoding():
    rng = random.Random(0)
    tokenizer = ByteLevelTokenizer.load()
    fragments = [
        "'ll",
        "'",
        " ",
        "  ",
        "\n",
        "\u00a0",
        "\u2003",
        "\x1c",
        "a",
        "The",
        "12",
        "!?",
        "é",
        "😀",
    ]
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "".join(rng.choices(fragments, k=size)) for size in range(200)
    ]
    for batch in (texts[:100], texts, texts, [""]):
        encoded = tokenizer.encode(Ragged.of_bytes(pa.array(batch)))
        assert [ids.tolist() for ids in encoded] == encode_unchunked(tokenizer, batch)


def test_shards_contain_all_documents_in_order(spark, tmp_path, either_size):
    tokenizer = ByteLevelTokenizer.load()
    output_dir = tmp_path / "token data"
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 20 * seed) for seed in range(40)),
        generate_text(0, 30_000),
    ]
    expected = [[*ids, 0] for ids in encode_unchunked(tokenizer, texts)]
    manifest_df = token_files.write_tokens(
        documents(spark, texts).repartition(5),
        str(output_dir),
        tokenizer,
        shard_ids=3000,
    )
    (output_dir / "shards" / "left-by-a-lost-task.s8b").write_bytes(b"cut short")

    rows = sort_by_id(token_files.read_tokens(spark, str(output_dir)))
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == expected
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(map(len, expected))
    )
    all_ids = [value for ids in expected for value in ids]
    last_shard = manifest_df.collect()[-1]
    with pa.OSFile(str(output_dir / "shards" / last_shard.name)) as file:
        assert (
            token_files.ShardReader(file).ids(1000, 3100).tolist()
            == all_ids[last_shard.start + 1000 : last_shard.start + 3100]
        )
    assert last_shard.start > 0
    with pytest.raises(FileExistsError):
        token_files.write_tokens(documents(spark, texts), str(output_dir), tokenizer)


def test_rejects_truncated_shard():
    with pytest.raises(ValueError, match="Not a complete"):
        token_files.ShardReader(pa.BufferReader(b"\0" * 100))
