import random

import pytest
from pyspark.sql import functions as F

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon phi chi psi omega".split()


def made_up_texts(seed=3, n=60):
    """Invented texts with copies, near copies, shared passages, repeated lines and odd white space."""
    random.seed(seed)
    line = lambda k: " ".join(random.choice(WORDS) + random.choice(["", "", "s", "1"]) for _ in range(k))
    texts = ["\n".join(line(random.randint(1, 30)) for _ in range(random.randint(1, 6))) for _ in range(n)]
    for i in range(0, n, 5):
        words = texts[i].split(" ")
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
    shared = line(20) + "\n" + line(5)
    texts += [texts[1], texts[1], f"{line(4)}\n{shared}", f"{shared}\t{line(9)}", "", " \n\t ", "one", "ONE", "two words", None, "é ü 漢字 🙂\n" * 3]
    return texts


@pytest.fixture(scope="session")
def texts():
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts under ids in steps of 3, with a row given twice, a row without id, and columns whose names operators also use."""
    rows = [(3 * i, t) for i, t in enumerate(texts)]
    table = spark.createDataFrame([*rows, rows[4], (None, texts[2])], "doc_id long, text string").repartition(3)
    return table.withColumns({"version": F.lit(1), "first_id": F.lit("x"), "phrase": F.lit(None).cast("string"), "lang": F.lit("en"), "score": F.lit(2)})


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
