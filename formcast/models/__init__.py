"""Training, persistence and scoring for models that predict home-win probability from game features."""
