"""Words and lines of a text, as column expressions."""

from pyspark.sql import functions as F

#: Characters that separate words.
SPACES = " \t\n\x0b\x0c\r"
#: A run of anything else is a word (Java and Python syntax).
WORD = r"[^\x20\x09-\x0D]+"


def words(text):
    """The words of ``text``; null and blank texts have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def word_count(text):
    """How many words ``text`` has, without building them."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def let(value, body):
    """``body(value)`` with ``value`` computed once for each row, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def free_names(docs, *names):
    """``names``, each with as many underscores in front as it takes to differ from every column of ``docs``."""
    taken = {c.lower() for c in docs.columns}

    def free(name):
        while name.lower() in taken:
            name = f"_{name}"
        return name

    return [free(n) for n in names]
