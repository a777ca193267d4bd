import hashlib
import random

import numpy as np
import pytest
import tiktoken

from tests.llm.support import documents, table
from voltledger.llm import jobs
from voltledger.llm.byte_pairs import SPLIT_PATTERN, decode_ids, encode_texts, ranks_path, read_ranks


@pytest.fixture(scope="module")
def library():
    ranks = {token: i for i, token in enumerate(read_ranks(ranks_path()))}
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_whole_table_matches_the_library(spark, data_root, library):
    got = {r["doc_id"]: r for r in jobs.token_ids(spark, f"{data_root}/sf0.01").collect()}
    for doc, text in documents(data_root):
        ids = library.encode_ordinary(text or "")
        assert tuple(got[doc]) == (doc, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                                   hashlib.sha256((text or "").encode()).hexdigest())


def test_odd_texts_round_trip(spark, library):
    rng = random.Random(3)
    texts = [None, "", " ", "<|endoftext|> it's", "a" * 5000, "ab" * 3000, "é" * 70, "😀‍😀 ٣٤ Ⅷ\x85\x1c\x00 z", "\t\r\n  x",
             "".join(rng.choice("theionab") for _ in range(4000)),
             *["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(160, 0x2FFF), 32])) for _ in range(200)) for _ in range(50)]]
    rows = [*enumerate(texts), (None, "no id"), (1, "")]
    got = decode_ids(encode_texts(table(spark, rows))).collect()
    assert len(got) == len(rows)
    by_id = {r["doc_id"]: r for r in got}
    for doc, text in rows:
        assert bytes(by_id[doc]["decoded"]).decode() == (text or "")
        assert np.frombuffer(bytes(by_id[doc]["ids"]), "<u4").tolist() == library.encode_ordinary(text or "")
    assert encode_texts(table(spark, [])).count() == 0
