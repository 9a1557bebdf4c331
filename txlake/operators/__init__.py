"""DataFrame-to-DataFrame steps: cleaning, validation, conforming, dimensions, facts and reports."""
