"""Token shards read back to the texts they were made of."""

import os

import numpy as np

from brinescope.llm import token_shards


def test_round_trip(spark, tmp_path):
    texts = ["It's  a test\n\n of 42 words.", None, "", "Größe é ñ 你好 \u3000x", "word " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(1)
    ranks = token_shards.load_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    rows = token_shards.write_token_shards(docs, ranks, f"file://{tmp_path}/out", length=64, shard_bytes=5000).orderBy("slot").collect()
    sequences = list(token_shards.read_sequences(f"file://{tmp_path}/out", length=64))
    assert [r.slot for r in rows] == list(range(len(sequences))) and len({r.shard for r in rows}) > 1
    order = np.argsort(np.argsort(token_shards.permuted(np.arange(len(rows)), 1 << token_shards.PLACE_BITS, 1)))
    stream = np.concatenate([sequences[i] for i in order])[:sum(r.n_tokens for r in rows)]
    encoding, sizes = token_shards._encoding(ranks)
    parts = [encoding.decode(p[:-1].tolist()) for p in np.split(stream, np.flatnonzero(stream == len(sizes)) + 1)][:len(texts)]
    assert sorted(parts) == sorted(t or "" for t in texts) and {d for r in rows for d in r.doc_ids} == set(range(5))
    again = list(token_shards.read_sequences(f"file://{tmp_path}/out", first=7, length=64))
    assert np.array_equal(np.stack(again), np.stack(sequences[7:]))


def test_permutation_is_one_to_one():
    for n in (1, 2, 17, 1000):
        assert sorted(token_shards.permuted(np.arange(n), n, 9)) == list(range(n))
