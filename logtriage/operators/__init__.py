"""DataFrame transformations that turn raw log text into the failure report."""
