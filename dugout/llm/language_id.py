"""Language by compression: the language whose dictionary packs a text smallest.

Each language has a zstandard dictionary of raw text taken from labelled
documents. A text is packed piece by piece with every dictionary, and the
smallest total names its language. Where the two smallest lie close together
the answer is marked as rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]+")


def learn_dictionaries(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", pieces: int = 32,
                       piece_chars: int = 512) -> dict[str, bytes]:
    """Raw dictionaries by language, from ``docs`` with a language and a text.

    A bounded sample: each language's documents fall into ``pieces`` slots by
    a hash of their text, and each slot gives ``piece_chars`` characters from
    the middle of one of them. Languages that more documents have come first.
    """
    text = F.col(text_col)
    start = F.greatest(F.lit(1), (F.length(text) / 2 - piece_chars / 2).cast("int"))
    rows = docs.where(F.col(lang_col).isNotNull() & text.isNotNull() & (F.trim(text) != "")).select(
        F.col(lang_col).alias("lang"), F.xxhash64(text).alias("dice"),
        F.substring(text, start, F.lit(piece_chars)).alias("piece"))
    slots = rows.groupBy("lang", F.pmod("dice", F.lit(pieces)).alias("slot")).agg(
        F.min(F.struct("dice", "piece")).alias("pick"), F.count("*").alias("rows"))
    found = slots.groupBy("lang").agg(F.sum("rows").alias("rows"), F.sort_array(F.collect_list("pick.piece"))
                                      .alias("picks")).orderBy(F.desc("rows"), "lang").collect()
    return {r.lang: plain(" ".join(r.picks)).encode() for r in found}


def plain(text: str) -> str:
    """The words of letters in lower case."""
    return " ".join(LETTERS.findall(text.lower()))


class Packer:
    """Sizes of texts under one raw dictionary.

    Every piece follows the dictionary's own last bytes, so that the packed
    block never falls back to plain storage, which would hide what a short text saves.
    """

    def __init__(self, raw: bytes, piece_bytes: int = 4096) -> None:
        settings = zstandard.ZstdCompressionParameters.from_level(
            3, min_match=3, search_log=2, strategy=zstandard.STRATEGY_BTOPT, write_content_size=0, write_dict_id=0)
        held = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        held.precompute_compress(compression_params=settings)
        self.pack = zstandard.ZstdCompressor(dict_data=held, compression_params=settings).compress
        self.lead, self.piece_bytes = raw[-256:], piece_bytes
        self.least = len(self.pack(self.lead))

    def size(self, data: bytes) -> int:
        step = self.piece_bytes
        return sum(len(self.pack(self.lead + data[i:i + step])) - self.least for i in range(0, len(data), step))


def classify(text: str | None, packers: dict[str, Packer], least_lead: int = 2) -> tuple[str, float, bool]:
    """The language, by what share the second best is larger, and whether by ``least_lead`` bytes or more.

    ``und``, 0 and false without a letter.
    """
    words = plain(text or "")
    if not packers or not any(map(str.isalpha, words)):
        return UNKNOWN, 0.0, False
    data = words.encode()
    sizes = sorted((packer.size(data), i, lang) for i, (lang, packer) in enumerate(packers.items()))
    if len(sizes) == 1:
        return sizes[0][2], 1.0, True
    score = min(1.0, max(0.0, 1 - sizes[0][0] / max(1, sizes[1][0])))
    return sizes[0][2], score, sizes[1][0] - sizes[0][0] >= least_lead


def identify(docs: DataFrame, dictionaries: dict[str, bytes], keep: list[str], text_col: str = "text",
             least_margin: float = 0.002, least_lead: int = 2) -> DataFrame:
    """The ``keep`` columns of every row with lang_pred, score (0 to 1) and accepted.

    Whole texts are read. Null texts and texts without a letter are ``und``,
    score 0, not accepted; so is every text if there are no dictionaries. Ties
    go to the language with more labelled documents and are not accepted. Nor are
    leads below ``least_lead`` bytes: in short texts about one in five leads of a single byte is wrong.
    """
    raw = {lang: data for lang, data in dictionaries.items() if data}

    @F.pandas_udf("lang_pred string, score double, clear boolean")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        packers = {lang: Packer(data) for lang, data in raw.items()}
        for texts in batches:
            yield pd.DataFrame([classify(t, packers, least_lead) for t in texts],
                               columns=["lang_pred", "score", "clear"])

    # A filter on a deterministic function's answer would pack every text a second time.
    once = predicted.asNondeterministic()
    found = docs.select(F.struct(*keep).alias("kept"), once(F.col(text_col)).alias("found"))
    return found.select("kept.*", "found.lang_pred", "found.score", (
        F.col("found.clear") & (F.col("found.score") >= least_margin)).alias("accepted"))
