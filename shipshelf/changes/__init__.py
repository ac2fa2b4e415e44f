"""Change analysis for pull request pushes: changed files, file types, routes and metadata."""
