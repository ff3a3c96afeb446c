"""Product catalogue jobs: loads with constraint checks, seeding, corrections and price history."""
