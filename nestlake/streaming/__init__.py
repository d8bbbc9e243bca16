"""Structured Streaming jobs over the Raw landing folders. Each job keeps its
progress in a checkpoint folder, so a stopped job resumes where it left off."""
