import os
import random

import numpy as np
import pytest
import tiktoken

import sparkfolio.llm.sequences as sequences


@pytest.fixture(scope="module")
def rank_file():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def texts():
    rng = random.Random(9)
    pieces = ["the", "Über", "it's", " ", " ", "  ", "\n", "\t", "12", "½", "!?", "\U0001f600", "中", "\xa0", "x" * 70]
    return [None, "", " ", "a ", "a\n b", "a \nb", "word " * 3000] + ["".join(rng.choices(pieces, k=rng.randint(1, 60))) for _ in range(400)]


@pytest.mark.parametrize("n", [1, 2, 3, 5, 64, 1000, 4097])
def test_places_are_a_permutation(n):
    places = sequences.place_of(np.arange(n), n)
    assert sorted(places.tolist()) == list(range(n))
    assert n < 60 or (np.abs(np.diff(places)) > 1).mean() > 0.8
    assert n < 60 or (sequences.place_of(np.arange(n), n, key=5) != places).any()


def test_round_trip(spark, rank_file, scratch):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, slot int").repartition(5)
    docs.write.parquet(scratch + "/docs")
    docs = spark.read.parquet(scratch + "/docs")
    length, shard, folder = 64, 7, scratch + "/shards"
    index = sequences.write_training_order(docs, rank_file, folder, length, shard).orderBy("slot").collect()
    n = len(index)
    assert [r.slot for r in index] == list(range(n))
    assert len(os.listdir(folder)) > 3
    read = list(sequences.read_slots(folder, 0, n + 5, length))
    assert len(read) == n
    assert [a.tolist() for a in sequences.read_slots(folder, 9, 11, length)] == [a.tolist() for a in read[9:20]]
    for r in index:
        with open(f"{folder}/{r.shard}", "rb") as file:
            file.seek(r.offset)
            assert file.read(2 * length) == read[r.slot].tobytes()
    stream = np.concatenate([read[r.slot][: r.n_tokens] for r in sorted(index, key=lambda r: r.sequence)])

    ranks = sequences.read_ranks(rank_file)
    plain = tiktoken.Encoding("plain", pat_str=sequences.PATTERN, mergeable_ranks=ranks, special_tokens={})
    ends = np.flatnonzero(stream == max(ranks.values()) + 1)
    found = [stream[a:b].tolist() for a, b in zip([0, *ends[:-1] + 1], ends)]
    assert sorted(found) == sorted(plain.encode_ordinary(t) for _, t in rows if t)
    assert {d for r in index for d in r.doc_ids} == {i for i, t in rows if t}


def test_no_text(spark, rank_file, scratch):
    spark.createDataFrame([(1, None)], "doc_id long, text string").write.parquet(scratch + "/docs")
    docs = spark.read.parquet(scratch + "/docs")
    assert sequences.write_training_order(docs, rank_file).count() == 0
    assert sequences.write_training_order(docs.filter("false"), rank_file).count() == 0
