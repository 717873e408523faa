"""Statistical models fitted to the campaign table and to visitor journeys."""
