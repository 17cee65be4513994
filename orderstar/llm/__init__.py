"""Jobs that clean, de-duplicate and pack web text for training language models."""
