"""Structured Streaming jobs. Each resumes from its checkpoint, processes new input and stops."""
