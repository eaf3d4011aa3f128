"""Training corpus configuration shared by the built-in queries and the pipeline."""

from outcomelens.functions.sql import constant
from outcomelens.llm.mixing import MixtureLevel, Mixture

SHARDS = 16
SCORE_THRESHOLD = 0.7

# Sources for each curated domain; all other sources default to the web domain.
_DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "science": ("src4", "src5"),
    "forums": ("src6", "src7", "src8", "src9"),
}
_DOMAINS = {
    source: domain for domain, sources in _DOMAIN_SOURCES.items() for source in sources
}
DOMAIN = f"coalesce(try_element_at({constant(_DOMAINS, 'map<string,string>')}, source), 'web')"

LEVELS = (
    MixtureLevel(DOMAIN, {"web": 0.5, "books": 0.2, "science": 0.15, "forums": 0.15}),
    MixtureLevel(
        "lang", {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}, other_weight=0.05
    ),
    MixtureLevel("source"),
)
# Match the corpus token count, upsampling scarce sources for up to two epochs.
TRAINING_MIX = Mixture(LEVELS, corpus_share=1.0, max_epochs=2)
# Without repeating documents, the target weights can only be met by downsampling the corpus.
SINGLE_PASS_MIX = Mixture(LEVELS, corpus_share=0.7, max_epochs=1)
