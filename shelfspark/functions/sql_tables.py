"""Product cards as a table function, for reading stored HTML within an SQL statement.

    SELECT p.fetch_id, c.* FROM catalogue_pages p, LATERAL product_cards(p.html, 'https://bookshop.example/catalogue') c
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql.functions import udtf

from shelfspark.functions.html import PRODUCT_CARD, PRODUCT_FIELDS, Field, class_tokens, extract_cards, parse_selector

# Star-rating class words and their ratings; matched case-sensitively.
RATING_WORDS = {"One": 1, "Two": 2, "Three": 3, "Four": 4, "Five": 5}

# Unicode white space; Python also counts the separators U+001C to U+001F.
WHITE_SPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace() and not 0x1C <= c <= 0x1F)


class ProductCards:
    """The cards of one HTML text; NULL, empty and card-free text gives no rows."""

    def __init__(self) -> None:
        self.card = parse_selector(PRODUCT_CARD)
        self.fields = [Field.of(*f) for f in PRODUCT_FIELDS]
        self.names = [f.name for f in self.fields]

    def eval(self, html: str, base_url: str) -> Iterator[tuple]:
        for n, values in enumerate(extract_cards(html, self.card, self.fields), start=1):
            card = dict(zip(self.names, values, strict=True))
            classes = class_tokens(card["rating_class"])
            yield (
                n,
                "Unknown" if card["title_attr"] is None else card["title_attr"],
                "£0.00" if card["price_text"] is None else card["price_text"].strip(WHITE_SPACE),
                RATING_WORDS.get(classes[1], 0) if len(classes) > 1 else 0,
                "Unknown" if card["availability_text"] is None else card["availability_text"].strip(WHITE_SPACE),
                base_url.rstrip("/") + "/" + (card["href"] or "").lstrip("./"),
            )


CARD_COLUMNS = "card_no int, title string, price_raw string, rating int, availability string, detail_url string"


def register_product_cards(spark: SparkSession, name: str = "product_cards") -> None:
    """Make ``name(html, base_url)`` a table function of the session."""
    spark.udtf.register(name, udtf(ProductCards, returnType=CARD_COLUMNS))
