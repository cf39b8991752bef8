import os
import random
from collections import Counter

import pytest
from corpus import odd_documents

from ticklake.llm import token_counts
from ticklake.llm.token_counts import TokenTransducer, load_vocabulary

sentencepiece = pytest.importorskip("sentencepiece")
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def transducer():
    return TokenTransducer(load_vocabulary(MODEL))


def made_up_texts(n):
    rng = random.Random(n)
    pieces = ["the", "ing", "Ünï", " ", "  ", "\n", "\t", "é", "漢字", "🎉", "1", "2024", "<s>", "</s>", "<unk>", "▁", "a", "b", "aaaa", "\x00", "ß", ".", "!!", "tion", "ment", "_", "http://"]
    return ["".join(rng.choices(pieces, k=rng.randrange(60))) for _ in range(n)] + ["", " ", "x", " " * 100, "a" * 500]


def test_counts_equal_the_library(library, transducer):
    texts = made_up_texts(2000)
    assert [transducer.count(t) for t in texts] == [len(t) for t in library.encode(texts)]


def test_chunk_maps_compose_in_any_grouping(library, transducer):
    rng = random.Random(1)
    for text in made_up_texts(150):
        marked = "▁" + text.replace(" ", "▁")
        cuts = sorted(rng.choices(range(len(marked) + 1), k=5))
        maps = [transducer.chunk_map(marked[a:b]) for a, b in zip([0, *cuts], [*cuts, len(marked)])]
        while len(maps) > 1:
            i = rng.randrange(len(maps) - 1)
            maps[i : i + 2] = [transducer.compose(maps[i], maps[i + 1])]
        total = transducer.run(transducer.start, maps[0].head)[1] + maps[0].tokens
        assert total == (len(library.encode(text)) if text else 1)


def test_real_documents_and_odd_rows(spark, library, monkeypatch):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    size = lambda text: (len(text.encode()), len(library.encode(text)))
    for table, long, chunk in ((docs, 1 << 18, 1 << 16), (docs, 500, 100), (odd_documents(spark), 1 << 18, 1 << 16), (odd_documents(spark), 0, 7)):
        monkeypatch.setattr(token_counts, "LONG", long)
        monkeypatch.setattr(token_counts, "CHUNK", chunk)
        expected = Counter((r.doc_id, *size(r.text or "")) for r in table.select("doc_id", "text").collect())
        assert Counter(map(tuple, token_counts.count_tokens(table, MODEL).collect())) == expected
    assert token_counts.count_tokens(docs.limit(0), MODEL).count() == 0
