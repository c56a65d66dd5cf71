"""Small made-up corpora and plain-Python versions of the text rules."""
import random
import re

SCHEMA = "doc_id long, text string, lang string, n long, id long, items string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text, pattern="[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(LOWER))


def prose(rng, n, letters="abcdeilnorst"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def corpus(spark, seed=1):
    """Copies, near copies, shared passages and odd rows, with columns whose names clash with the operators' own."""
    rng = random.Random(seed)
    texts = [prose(rng, rng.randint(5, 200)) for _ in range(12)]
    passage = prose(rng, 90)
    for text in texts[:6]:
        own = text.split()
        own[len(own) // 2] = "changed"
        texts += [text, " ".join(own), f"{prose(rng, 30)} {passage} {prose(rng, 30)}"]
    texts += [None, "", "  \n\t ", "one", "same " * 300, "Ünï côdé 日本語 🎉 <|endoftext|> x", prose(rng, 20_000), "a" * 3000]
    rows = [(i, t, "xx", 1, 2, "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA), dict(enumerate(texts))


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
