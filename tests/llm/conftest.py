import os
import random
import tempfile

import pytest
from pyspark.sql import SparkSession

DOCS = "doc_id long, text string, key string, start string, piece string"


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="llm-test-"))
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, numbered from 0, with further columns that share names with internal ones."""
    return lambda texts: spark.createDataFrame([(i, t, "k", "s", "p") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="session")
def corpus():
    """Invented texts with copies, near copies, shared passages, repeats within a text and odd ones."""
    r = random.Random(5)
    word = lambda: "".join(r.choice("abcdeéß") for _ in range(r.randint(1, 6)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared, texts = text(90), [text(r.randint(1, 300)) for _ in range(40)]
    texts += texts[:6] + [t.replace("a", "b", 1) for t in texts[:12]]
    texts += [f"{text(20)} {shared} {text(30)}" for _ in range(8)]
    texts += [f"{text(10)}\n{shared}\t{text(5)} {shared}", "x " * 400, "y" * 900, "x " * 399, None, None, "", " \t\n", "A a A", "one"]
    r.shuffle(texts)
    return texts
