"""Made-up personal data and look-alikes, planted among the words of documents to train and measure its detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What is planted: d is a digit, D the digit that makes the card number valid, E one that makes it invalid, h a digit of a
#: hexadecimal number, x a letter or digit, w a word. All stand for themselves after a backslash, as other characters do anywhere.
PERSONAL = {
    "email": (r"w.dd@w.\e\xample.com", r"w (at) w (\dot) org", r"w[at]w.\e\xample", r"w.w (at) w.com"),
    "card": (r"dddd.dddd.dddd.dddD", r"dddd  dddd  dddd  dddD", r"dddd-dddd-dddd-dddD", r"dddddddddddddddD"),
    "phone": (r"(0dd) ddd-dddd", r"0dd ddd dddd", r"0ddd dddddd", r"0dd-ddd-dddd", r"(ddd) ddd dddd", r"ddd ddd dddd", r"ddd.ddd.dddd", r"+dd ddd ddd dddd", r"ddd-ddd-dddd", r"dd dd dddddddd"),
    "secret": (r"hhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhh", r"hhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhh", r"xxxxxxxxxxxxxxxxxxxxxxxx", r"p\k_xxxxxxxxxxxxxxxxxxxx"),
}
PLAIN = {
    "email": (r"d (at) d.dd", r"w (at) d.d"),
    "card": (r"dddd.dddd.dddd.dddE", r"dddd  dddd  dddd  dddE", r"dddd-dddd-dddd", r"dddd ddd ddd ddd"),
    "phone": (r"20dd-0d-1d", r"20dd-0d-0d 1d", r"0d.0d.20dd 1d", r"1d.0d.20dd 0d", r"1d.0d.20dd", r"20dd - 20dd", r"19dd-20dd", r"ddd ddd", r"d ddd ddd ddd", r"978-d-dd-dddddd-d", r"dd.dd dd.dd", r"dddd-dddd", r"dd dd dd", r"(19dd) ddd ddd-ddd", r"(20dd) dd dd-dd"),
    "secret": (r"w-w-20dd-w-w", r"w_w_w_w_dd", r"w/w/w/20dd/w", r"hhhhhhhh-w-w-w-dd", r"hhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhh"),
}
#: Words that often stand before them; half of them have none. The last look-alike of a secret is a checksum and always has its own.
BEFORE = {"email": ("write to ", "mail: "), "card": ("card ", "paid with "), "phone": ("call ", "phone: ", "tel. "), "secret": ('token = "', "api_key: ", "password=")}
BEFORE_PLAIN = {"email": ("sold ", "from "), "card": ("order no. ", "invoice "), "phone": ("from ", "order ", "isbn "), "secret": ("file ", "id: ")}
CHECKSUM = ("commit ", "sha1: ", "checksum ")


def filled(pattern: str, seed: Column, word: Column) -> Column:
    """A pattern with its letters replaced at random, by ``seed``."""
    def pick(i: int, letters: str) -> Column:
        return F.substr(F.lit(letters), F.pmod(F.xxhash64(seed, F.lit(i)), F.lit(len(letters))).cast("int") + 1, F.lit(1))

    kinds = {"d": "0123456789", "h": "0123456789abcdef", "x": "ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789"}
    parts, plain, last = [], False, None
    for i, c in enumerate(pattern):
        if plain or c not in "\\DEwhdx":
            parts.append(F.lit(c))
        elif c == "w":
            parts.append(word)
        elif c in kinds:
            parts.append(pick(i, kinds[c]))
        elif c in "DE":
            last = c
        plain = c == "\\" and not plain
    text = F.concat(*parts)
    if not last:
        return text
    digits = F.regexp_replace(text, "[^0-9]", "")
    valid = F.get(F.filter(F.array(*[F.lit(str(n)) for n in range(10)]), lambda n: F.call_function("luhn_check", F.concat(digits, n))), F.lit(0))
    return F.concat(text, valid if last == "D" else F.pmod(valid.cast("int") + 3, F.lit(10)).cast("string"))


#: Patterns in all.
PATTERNS = sum(len(several) for kinds in (PERSONAL, PLAIN) for several in kinds.values())


def planted(docs: DataFrame, per_document: int = PATTERNS) -> DataFrame:
    """Short texts around one planted item each: ``per_document`` patterns for each document with a word, which differ from document to document.

    Returns doc_id (a number of its own), text, label (1 for personal data), planted_kind, planted_start and planted_end. The words around
    an item come from a random place of the document's text.
    """
    text = F.coalesce("text", F.lit(""))
    seed = F.xxhash64("doc_id", "text")
    place = F.pmod(seed, F.greatest(F.length(text), F.lit(1))).cast("int")
    word = F.lower(F.regexp_extract(text, "[A-Za-z]{3,12}", 0))
    base = docs.select(seed.alias("seed"), word.alias("word"), F.substr(text, place, F.lit(30)).alias("left"), F.substr(text, place + 30, F.lit(30)).alias("right")).filter("word <> ''").distinct()
    items = []
    for label, patterns, cues in ((1, PERSONAL, BEFORE), (0, PLAIN, BEFORE_PLAIN)):
        for kind, several in patterns.items():
            for pattern in several:
                number = F.lit(len(items))
                own = CHECKSUM if not label and pattern == PLAIN["secret"][-1] else cues[kind]
                choice = F.pmod(F.xxhash64("seed", number), F.lit(len(own) * (1 if own is CHECKSUM else 2))).cast("int")
                cue = F.coalesce(F.get(F.array(*map(F.lit, own)), choice), F.lit("token " if label and kind == "secret" else ""))
                chosen = F.pmod(F.xxhash64("seed") + number, F.lit(PATTERNS)) < per_document
                items.append(F.when(chosen, F.struct(F.xxhash64("seed", number).alias("doc_id"), F.lit(label).alias("label"), F.lit(kind).alias("planted_kind"), cue.alias("cue"),
                                      filled(pattern, F.xxhash64("seed", number), F.col("word")).alias("item"))))
    rows = base.select("left", "right", F.explode(F.array(*items)).alias("x")).filter("x is not null").select("left", "right", "x.*")
    start = F.length("left") + 1 + F.length("cue")
    return rows.select("doc_id", F.concat("left", F.lit(" "), "cue", "item", F.lit(" "), "right").alias("text"), "label", "planted_kind", start.alias("planted_start"), (start + F.length("item")).alias("planted_end"))
