"""Document quality scoring by perplexity under a language model trained on trusted text."""
