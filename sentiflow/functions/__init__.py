"""Column expressions: text cleaners, JSON field typing, time parsing and URL checks."""
