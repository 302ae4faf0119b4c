"""Texts that every operator must accept."""

# Rows that every operator must accept: nulls, no words, a very long text, ties
# and repeated rows. All texts are made up for the tests.
ODD_TEXTS = [
    (1, "The quick brown fox jumps over the lazy dog."), (2, "The quick  brown fox jumps over the lazy dog."),
    (2, "The quick  brown fox jumps over the lazy dog."), (3, None), (4, ""), (5, " \n\t "), (6, "12 34 ###"),
    (7, "word " * 60_000), (8, "x" * 200_000), (9, "Ünï çødé ΣΑΣ 漢字 🙂"), (10, "</s> <|endoftext|> [INST]"),
    (11, "Price: \u00a0 \u00a0 12 euros\u3000or\u2003so\u0085"),
]
