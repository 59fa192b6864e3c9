"""``python -m sightline``: the file-to-file ranking job."""

from sightline.plans.job import main

if __name__ == "__main__":
    main()
