"""Flashcard generation from study documents."""
