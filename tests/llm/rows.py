"""Small documents made up for the tests: copies, shared passages, odd texts and clashing column names."""

import random

from pyspark.sql import types as T

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType()),
    # names that the operators use themselves
    *[T.StructField(name, T.IntegerType()) for name in ("size", "shard", "mix", "content", "log_importance", "draw")]])


def texts(seed: int = 1) -> list[tuple[int | None, str | None, str | None]]:
    """Ids, texts and sources."""
    random.seed(seed)
    words = [f"{a}{b}" for a in ("so", "la", "mi", "re", "do", "fa") for b in ("na", "ti", "ko", "be", "xu")]
    passage = " ".join(random.choices(words, k=45))
    rows = []
    for i in range(60):
        body = " ".join(random.choices(words, k=random.randint(1, 150)))
        if i % 4 == 0:
            body += f"\n{passage}\t" + random.choice(words)
        rows.append((i, body, f"s{i % 3}" if i % 7 else None))
    rows += [(60, rows[5][1], "s1"), (61, rows[5][1] + " end", "s1"), (62, None, "s2"), (63, "", "s2"),
             (64, " \n\t ", None), (65, "word " * 30_000, "s0"), (66, passage + " " + passage, "s0"),
             (67, "Größe Σ ÀB c 漢字 \x1c <|endoftext|> it's!!", "s1")]
    return rows


def documents(spark, rows=None):
    rows = texts() if rows is None else rows
    return spark.createDataFrame([(i, t, None, s, len(t or ""), 1, 2, 3, 4, 5, 6) for i, t, s in rows], SCHEMA)


def odd_documents(spark):
    """The same with a repeated row and two rows without an id."""
    rows = texts()
    return documents(spark, rows + [rows[3], (None, "no id here", "s0"), (None, None, None)])
