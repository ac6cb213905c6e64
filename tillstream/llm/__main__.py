"""CLI entry point for the corpus plans: ``python -m tillstream.llm --help``."""

from tillstream import cli
from tillstream.llm import plans

COMMANDS = [
    plans.language_model_scores,
    plans.benchmark_leaks,
    plans.quality_scores,
    plans.embedding_duplicates,
    plans.archived_pages,
    plans.stored_tokens,
    plans.document_token_counts,
    plans.chat_texts,
    plans.source_mixture,
    plans.shingle_components,
]

if __name__ == "__main__":
    cli.main(offered=COMMANDS)
