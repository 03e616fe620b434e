"""Operators that prepare text, pages, chats and vectors for language-model training."""
