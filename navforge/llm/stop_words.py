"""Stop word lists. The stop word ratio of a text helps distinguish prose from lists, menus and noise."""

# The most common function words in each language, lowercased.
STOP_WORDS_BY_LANGUAGE = {
    "de": """aber als am an auch auf aus bei das dass dem den der des die ein eine einen er es für hat ich im in ist mit
        nach nicht oder sich sie sind und von war wie wir zu""",
    "en": """a an and are as at be been but by for from had has have he her his i in is it its not of on or she that the
        their there they this to was we were which will with you""",
    "es": "al como con de del el en es esta ha la las lo los más no para pero por que se sin su sus un una y",
    "fr": """à au aux avec ce dans de des du elle en est et il la le les mais ne nous on ou par pas pour que qui sa se
        son sont sur un une""",
}

STOP_WORDS = frozenset(
    word for words in STOP_WORDS_BY_LANGUAGE.values() for word in words.split()
)
