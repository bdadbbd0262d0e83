"""Feature encoding, the two purchase classifiers, and storage for models and training runs."""
