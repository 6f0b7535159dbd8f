"""Fixed word lists and character classes used by the text cleaners.

The values here are data, not logic: changing any of them changes which
tokens reach the features, so they are kept together and spelled out.
"""

# English stop words, 153 of them: the usual English function words without
# their apostrophe forms (a word-character tokeniser never produces those),
# followed by the contraction stems such a tokeniser leaves behind.
# Negations such as "not", "no" and "don" are deliberately on the list.
STOP_WORDS = tuple(
    """
    i me my myself we our ours ourselves you your yours yourself yourselves
    he him his himself she her hers herself it its itself they them their
    theirs themselves what which who whom this that these those am is are was
    were be been being have has had having do does did doing a an the and but
    if or because as until while of at by for with about against between into
    through during before after above below to from up down in out on off over
    under again further then once here there when where why how all any both
    each few more most other some such no nor not only own same so than too
    very s t can will just don should now
    d ll m o re ve y ain aren couldn didn doesn hadn hasn haven isn ma mightn
    mustn needn shan shouldn wasn weren won wouldn
    """.split()
)

# Words that are frequent in every sentiment class of tool and home-improvement
# reviews, so they carry no signal; removed after lemmatising.
DOMAIN_WORDS = tuple(
    "even light little month one price product quality use well work".split()
)

# The ASCII punctuation characters. A token that is a substring of this
# string (the empty token included) is pure punctuation and is dropped.
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

# Characters deleted from every surviving token by the punctuation pass:
# '!', '#' to '&', '(' to '`' (which spans digits, capitals and '_'), '|'
# and '~'. Lower-case letters, '"', '{' and '}' survive.
STRIP_CHARACTERS = r"[\x21\x23-\x26\x28-\x60\x7c\x7e]"

# Noun suffix rewrites tried by the lemmatiser, as (ending, replacement).
# A token also stands as its own candidate.
NOUN_SUFFIX_RULES = (
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
)
