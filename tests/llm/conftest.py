import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))
# Workers import the operators by name.
os.environ["PYTHONPATH"] = os.pathsep.join([os.path.dirname(os.path.dirname(os.path.dirname(__file__))), os.environ.get("PYTHONPATH", "")])

DOCS = "doc_id long, text string"


@pytest.fixture(scope="session")
def prose():
    """Made-up texts: originals, edited copies, exact copies, and odd rows."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("aeiou") + rng.choice("dlnrst") for _ in range(rng.randint(1, 4))) for _ in range(300)]
    rows = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.randint(30, 120)))) for i in range(40)]
    for i in range(60):
        copy = rng.choice(rows[:15])[1].split()
        for _ in range(rng.randint(0, 5)):
            copy[rng.randrange(len(copy))] = "changed"
        rows.append((100 + i, " ".join(copy)))
    return rows + [(300, None), (301, ""), (302, " \n"), (303, "One"), (304, "one"), (305, "Zwei drei"), (306, "é" * 3000)]


@pytest.fixture
def docs(spark, prose):
    from pyspark.sql import functions as F

    # A further column whose name an operator also uses for its own results.
    return spark.createDataFrame(prose, DOCS).withColumn("score", F.lit("x"))


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], DOCS)
