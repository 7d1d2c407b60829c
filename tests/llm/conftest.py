import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, *filter(None, [os.environ.get("PYTHONPATH")])])  # for Spark's Python tasks

#: Made-up texts: odd, empty, repeated and very long ones.
TEXTS = [
    None, "", " \t ", "\n", "\n\n a \n", "One line\nshared Line \nOther", "shared line\nMore words here", "  SHARED LINE\t\n\nagain", "shared\x0bline\nx",
    "É shared line\nÀ", "the cat sat on the mat " * 40, "the cat sat on the mat " * 40 + "once", "x" * 5000, "word " * 30000 + "\n" + "shared line",
    "ünï çödé — 漢字 かな\u0301 \U0001f600 ok\u00a0ok\u2003ok", "a\r\nb\x0cc\x1cd e", "<|endoftext|> in<|startoftext|>side It's we'LL 'study 1234 #*$%&|<>", "ΑΣ ΑΣ. ﬁne Straße",
]


@pytest.fixture
def documents(spark):
    """The texts as documents; the last two rows repeat one, and one has no id."""
    rows = [(i, x, "en" if i % 2 else None) for i, x in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5], rows[5], (None, TEXTS[6], None)], "doc_id bigint, text string, lang string")


@pytest.fixture
def clashing(documents):
    """Documents with further columns named like the results and inner columns of the operators."""
    names = ("id", "version", "key", "doc", "found", "n_lines", "n_words", "kept", "ids", "score", "print", "items", "value", "spans", "text_", "host", "row_id", "a", "b", "drops")
    from pyspark.sql import functions as F
    return documents.withColumns({x: F.lit("mine") for x in names})
