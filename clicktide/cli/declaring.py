"""Decorator and helpers for declaring CLI commands and their options."""

from argparse import Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

Job = Callable[[SparkSession, Namespace], None]


class Option:
    """A command-line argument and its ``argparse`` settings."""

    def __init__(self, name: str, help_text: str, **settings):
        has_default = settings.get("default") is not None
        self.name = name
        self.settings = {
            "help": f"{help_text} (default: %(default)s)" if has_default else help_text,
            **settings,
        }

    def add_to(self, parser) -> None:
        """Add this argument to ``parser``."""
        parser.add_argument(self.name, **self.settings)


class OneOf:
    """A group of mutually exclusive options. If ``needed`` is true, exactly one is required."""

    def __init__(self, *options: Option, needed: bool = False):
        self.options = options
        self.needed = needed

    def add_to(self, parser) -> None:
        """Add this group and its options to ``parser``."""
        group = parser.add_mutually_exclusive_group(required=self.needed)
        for option in self.options:
            option.add_to(group)


def required_option(name: str, help_text: str, **settings) -> Option:
    """Create a required option."""
    return Option(name, help_text, required=True, **settings)


def flag_option(name: str, help_text: str) -> Option:
    """Create a boolean flag."""
    return Option(name, help_text, action="store_true")


@dataclass(frozen=True)
class Command:
    """A subcommand named after its handler function, whose docstring is used as the help text."""

    run: Job
    options: tuple[Option | OneOf, ...]
    epilog: str | None = None

    def add_to(self, subparsers) -> None:
        """Register this command with ``subparsers``."""
        parser = subparsers.add_parser(
            self.run.__name__.replace("_", "-"),
            help=self.run.__doc__,
            description=self.run.__doc__,
            epilog=self.epilog,
            formatter_class=RawDescriptionHelpFormatter,
        )
        parser.set_defaults(run=self.run)
        for option in self.options:
            option.add_to(parser)


def command(
    *options: Option | OneOf, epilog: str | None = None
) -> Callable[[Job], Command]:
    """Turn the decorated function into a command with the given options."""
    return lambda handler: Command(handler, options, epilog)
