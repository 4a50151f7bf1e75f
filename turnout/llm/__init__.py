"""LLM data preparation: crawl archives, text extraction, filtering, dedup and tokenization."""
