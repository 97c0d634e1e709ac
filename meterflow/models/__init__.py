"""Training, scoring, persistence and tuning of models that estimate settled consumption."""
