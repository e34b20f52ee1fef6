"""Round-trip tests for token files and their Elias-Fano index."""

import io
import random
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs
from tokenizers import Tokenizer

from keytally.llm.elias_fano import EliasFano
from keytally.llm.queries import BYTE_TOKENIZER
from keytally.llm.tables import resolve_tokenizer_path
from keytally.llm.text_encoder import TextEncoder, splits_at_spaces
from keytally.llm.token_files import TokenShard, read_token_files, write_token_files
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import sorted_rows


def encode_with_reference_tokenizer(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    "values",
    [
        [7],
        [5] * 1_000,
        list(range(-500, 500)),
        [-(2**63), 2**63 - 1],
        [*range(600), 10**15, 10**15 + 1],
        sorted(random.Random(0).choices(range(10**9), k=5_000)),
    ],
    ids=["one", "equal", "dense", "extreme", "gap", "sparse"],
)
def test_elias_fano_round_trip_preserves_all_values(values):
    index = EliasFano.read(io.BytesIO(EliasFano.encode(np.array(values)).to_bytes()))
    assert index.select(np.arange(len(values))[::-1]).tolist() == values[::-1]
    with pytest.raises(IndexError):
        index[len(values)]


def test_elias_fano_size_is_close_to_entropy_bound():
    boundaries = np.cumsum(np.random.default_rng(0).geometric(1 / 1_000, 50_000))
    assert (
        8 * len(EliasFano.encode(boundaries).to_bytes()) / 50_000 < np.log2(1_000) + 2.5
    )


def test_elias_fano_rejects_unsorted_values():
    with pytest.raises(ValueError):
        EliasFano.encode(np.array([2, 1]))


def test_per_word_encoding_matches_reference_tokenizer():
    rng = random.Random(0)
    parts = [*"   \n\ta1.é\u00a0\u2003\u3000\x85\x1c日🙂", "'s", "the", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=size % 25)) for size in range(3_000)]
    tokenizer_json = Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text("utf-8")
    assert splits_at_spaces(tokenizer_json)
    encode = TextEncoder(tokenizer_json).by_words
    ids = (
        encode(pa.array(texts[:1_000])).to_pylist()
        + encode(pa.array(texts[1_000:])).to_pylist()
    )
    assert ids == encode_with_reference_tokenizer(BYTE_TOKENIZER, texts)


@pytest.mark.parametrize(
    "name, end_id", [(BYTE_TOKENIZER, 0), ("word_bpe_49k.json", 70_000)]
)
def test_token_files_round_trip_documents_in_order(spark, tmp_path, name, end_id):
    rng = random.Random(0)
    output_dir = f"{tmp_path}/token files"
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        *(generate_text(rng, n) for n in range(100)),
    ]
    rows = [
        *zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts),
        (0, "b"),
        (0, "a"),
    ]
    docs_df = make_documents_df(spark, [*rows, (None, "no id")])
    shards = write_token_files(
        docs_df, output_dir, resolve_tokenizer_path(name), end_id, 2_000
    ).collect()

    doc_ids, texts = zip(*sorted_rows(rows))
    id_lists = [[*ids, end_id] for ids in encode_with_reference_tokenizer(name, texts)]
    expected = zip(
        doc_ids, accumulate(map(len, id_lists), initial=0), map(len, id_lists), id_lists
    )
    assert sorted_rows(read_token_files(spark, output_dir)) == list(expected)

    files = sorted(Path(output_dir).glob("*.bin"))
    stored_ids = [np.fromfile(file, "<u4" if end_id else "<u2") for file in files]
    assert len(files) == len(shards) > 2
    assert np.concatenate(stored_ids).tolist() == sum(id_lists, [])
    last_shard = TokenShard(output_dir, files[-1].stem)
    assert last_shard.ids_of(doc_ids[-1]).tolist() == id_lists[-1]
    with pytest.raises(KeyError):
        last_shard.ids_of(doc_ids[-1] - 1)


def test_token_shard_resolves_local_paths_and_s3a_uris(spark, tmp_path, monkeypatch):
    output_dir = f"{tmp_path}/my tokens"
    docs_df = make_documents_df(spark, [(7, "one")])
    expected = [*encode_with_reference_tokenizer(BYTE_TOKENIZER, ["one"])[0], 0]
    shard_name = (
        write_token_files(
            docs_df, output_dir, resolve_tokenizer_path(BYTE_TOKENIZER), 0
        )
        .first()
        .shard
    )
    assert TokenShard(output_dir, shard_name).ids_of(7).tolist() == expected

    # Mock an S3 bucket backed by the local directory.
    location_by_uri = {
        f"s3://corpus/my%20tokens/{shard_name}": (
            fs.LocalFileSystem(),
            f"{output_dir}/{shard_name}",
        )
    }
    monkeypatch.setattr(
        fs, "FileSystem", SimpleNamespace(from_uri=location_by_uri.__getitem__)
    )
    assert (
        TokenShard("s3a://corpus/my tokens", shard_name).ids_of(7).tolist() == expected
    )


def test_empty_table_writes_empty_output_that_is_not_overwritten(spark, output):
    args = (
        make_documents_df(spark, []),
        output,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        0,
    )
    write_token_files(*args)
    assert read_token_files(spark, output).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(*args)
