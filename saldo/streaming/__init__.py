"""Keeping the marts current while postings arrive as a stream."""
