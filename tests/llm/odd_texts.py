"""Texts that operators must handle, invented for the tests."""

ODD = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "The  quick\tbrown fox  jumps \n over the lazy dog's tail. ",
    "a\x1cb \x85c d e 　 f",
    "Stop <|endoftext|> go<|endoftext|><|startoftext|>",
    "É́ é ́x ñandú ΣΑΣ İstanbul K ſecret ß",
    "x" * 3000,
    "word " * 3000,
    "  leading and trailing   ",
    "tabs\t\tand \n\n lines\r\n 12345 67.8% it's we'll I'D",
    "🙂🙂 emoji 漢字 かな 한국어 नमस्ते",
]


def documents(spark, texts):
    """One row per text with its position as ``doc_id``, and columns whose names may clash."""
    rows = [(i, t, None, "n", "word") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, n string, word string")
