import pytest

# Made-up rows: repeated texts, nulls, empty text, unusual spaces, one long text.
WORDS = ("the river runs past old stone mills and quiet farms where people meet "
         "every autumn to trade apples cheese wool and stories about storms").split()


def prose(seed: int, n: int) -> str:
    """``n`` words drawn by a simple rule, different for each seed."""
    out, state = [], seed * 7919 + 17
    for _ in range(n):
        state = (state * 1103515245 + 12345) % (1 << 31)
        out.append(WORDS[state // 65536 % len(WORDS)] + str(state // 4096 % 9))
    return " ".join(out)


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with nulls in every column, ties, repeated rows and a clashing column."""
    rows = [(5, "same text here", "en", "a", 1), (5, "same text here", "en", "a", 1),
            (2, None, None, None, None), (3, "", "fr", "b", 0), (9, " \n\t ", "fr", "b", 3),
            (1, "Ünï  spaced words\r\nand , signs!", "de", None, 2),
            (7, prose(1, 6000), "en", "a", 6), (8, prose(2, 40), None, "c", 9)]
    return spark.createDataFrame([(*r, 0.5) for r in rows],
                                 "doc_id long, text string, lang string, source string, "
                                 "n_chars long, score double")
