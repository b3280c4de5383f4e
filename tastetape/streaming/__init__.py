"""Streaming jobs that watch a directory for new files and can be stopped and resumed at any point."""
