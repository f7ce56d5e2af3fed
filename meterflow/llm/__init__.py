"""Operators that prepare text corpora, web pages and chats for training language models."""
