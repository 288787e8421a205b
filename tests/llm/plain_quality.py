"""Python reference implementation of the quality score, looping over passages, words and bytes."""

import math
import re
from itertools import pairwise

import numpy as np

from frostline.llm import quality
from frostline.llm.arrays import GOLDEN_RATIO_64

NUM_KINDS = max(quality._BYTE_CLASS_LOOKUP) + 1


def _mix_hash(value):
    mixed = value * int(GOLDEN_RATIO_64) % 2**64
    return mixed ^ mixed >> 29


def _hash_bucket(word):
    head, tail = (
        int.from_bytes(part, "little") for part in (word[:8], word[-8:].rjust(8, b"\0"))
    )
    return (
        _mix_hash(_mix_hash((head * int(GOLDEN_RATIO_64) + tail) % 2**64) + len(word))
        % 64
    )


def split_passages(text):
    data = (text or "").encode() + b"\n"
    word_offsets = [word.start() for word in re.finditer(rb"\S+", data)]
    num_passages = max(1, math.ceil(len(word_offsets) / quality.PASSAGE_WORDS))
    boundaries = [
        0,
        *(
            word_offsets[len(word_offsets) * n // num_passages]
            for n in range(1, num_passages)
        ),
        len(data),
    ]
    return [data[start:end] for start, end in pairwise(boundaries)]


def extract_features(passage, prev_passage):
    words = passage.split()
    bigram_freqs = np.zeros((NUM_KINDS, NUM_KINDS))
    bucket_freqs = np.zeros(64)
    num_words = max(len(words), 1)
    for prev_byte, byte in pairwise(prev_passage[-1:] + passage):
        bigram_freqs[
            quality._BYTE_CLASS_LOOKUP[prev_byte], quality._BYTE_CLASS_LOOKUP[byte]
        ] += 1 / len(passage)
    for word in words:
        bucket_freqs[_hash_bucket(word)] += 1 / num_words
    return np.r_[
        2 * np.sqrt(bigram_freqs.ravel()),
        2 * np.sqrt(bigram_freqs.sum(axis=0)),
        bucket_freqs,
        2 * sum(prev_word == word for prev_word, word in pairwise(words)) / num_words,
        2 * (len(words) - len(set(words))) / num_words,
        math.log(len(passage) / num_words) / 2,
        math.log1p(len(words)) / 8,
    ]


def score(model, text):
    weights = model.weights
    pooled = 0.0
    attention_sum = 0.0
    for prev_passage, passage in pairwise([b"\n", *split_passages(text)]):
        centred = extract_features(passage, prev_passage) - model.centre
        embedding = np.tanh(centred @ weights["embed"] + weights["embed_bias"])
        gate = 1 / (1 + np.exp(-embedding @ weights["gate"]))
        attention = math.exp(
            (np.tanh(embedding @ weights["content"]) * gate) @ weights["attend"]
        )
        pooled = pooled + attention * embedding
        attention_sum = attention_sum + attention
    return 1 / (
        1
        + math.exp(
            -pooled @ weights["score"] / attention_sum - weights["score_bias"][0]
        )
    )
