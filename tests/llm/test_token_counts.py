from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from ridecast.llm.token_lookup import CachingTokenizer, resolve_tokenizer_path


def reference_token_ids(tokenizer_name, texts):
    texts = [text or "" for text in texts]
    if tokenizer_name.endswith(".model"):
        return SentencePieceProcessor(
            model_file=resolve_tokenizer_path(tokenizer_name)
        ).encode(texts)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_token_ids_match_reference_when_cache_overflows(rows, name):
    texts = [text or "" for _, text in rows]
    tokenizer = CachingTokenizer(
        name, Path(resolve_tokenizer_path(name)).read_bytes(), cache_entries=500
    )
    actual = []
    for start in range(0, len(texts), 3):
        ids, offsets = tokenizer.token_ids(pa.array(texts[start : start + 3]))
        actual += [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])]
    assert actual == reference_token_ids(name, texts)
