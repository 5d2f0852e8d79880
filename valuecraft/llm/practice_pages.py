"""Labelled practice pages in many layouts, written around sentences of real pages."""

from __future__ import annotations

import numpy as np

from valuecraft.llm.html_blocks import Block, split_blocks

#: Usual wrappers of main text. A class in braces is sometimes left out.
MAIN = ["<article>", "<main>", "<main><article>", "<div{ class='content'}>", "<div{ class='post-content'}>",
        "<div{ id='main-content'}>", "<section{ class='article-body'}>", "<div{ class='entry'}>", "<div{ class='story text'}>"]

#: Usual wrappers of what surrounds it, by the kind of text they hold.
AROUND = {
    "links": ["<nav>", "<div{ class='menu'}>", "<div{ id='navbar'}>", "<header><nav>", "<ul{ class='breadcrumbs'}>",
              "<div{ class='related'}>", "<div{ class='tags share'}>", "<aside><div{ class='links'}>"],
    "line": ["<footer>", "<header>", "<div{ id='footer'}>", "<div{ id='header'}>", "<div{ class='copyright'}>",
             "<div class='ad'>", "<div class='advert'>", "<div class='sponsored promo'>", "<div class='banner'>"],
    "text": ["<aside>", "<div class='sidebar'>", "<div class='widget'>", "<div class='cookie notice'>", "<div class='ad'>",
             "<div class='newsletter popup'>", "<div class='alert consent'>", "<footer>", "<div role='complementary'>"],
    "form": ["<form>", "<form{ class='search'}>", "<form{ class='login'}>", "<div{ class='subscribe'}><form>"],
    "comments": ["<section class='comments'>", "<div id='comments'>", "<div class='discussion replies'>", "<ol class='comment-list'>"]}


def _wrap(random: np.random.Generator, wrapper: str, inner: str) -> str:
    while "{" in wrapper:
        before, _, rest = wrapper.partition("{")
        name, _, after = rest.partition("}")
        wrapper = before + name * (random.random() < 0.8) + after
    tags = [t.split()[0].strip("<>") for t in wrapper.split("<")[1:]]
    return wrapper + inner + "".join(f"</{t}>" for t in reversed(tags))


def practice_page(random: np.random.Generator, sentences: list[str]) -> tuple[list[Block], list[bool]]:
    """The blocks of one invented page and which of them are main text."""
    pick = lambda: sentences[random.integers(len(sentences))]
    some = lambda low, high: range(random.integers(low, high + 1))
    short = lambda: " ".join(pick().split()[:random.integers(1, 7)])
    text = lambda most=6: " ".join(pick() for _ in some(1, most))

    def around() -> str:
        kind = list(AROUND)[random.integers(len(AROUND))]
        wrapper = AROUND[kind][random.integers(len(AROUND[kind]))]
        inner = {
            "links": lambda: "<ul>" + "".join(f"<li><a href='/'>{short()}</a></li>" for _ in some(2, 9)) + "</ul>",
            "line": lambda: f"<h1>{short()}</h1>" if random.random() < 0.2 else f"{pick()} {short()}",
            "text": lambda: "".join(f"<p>{text(2)}</p>" for _ in some(1, 3)),
            "form": lambda: f"<label>{short()}</label><input><button>{short()}</button>",
            "comments": lambda: "".join(f"<div{' class=comment' * (random.random() < 0.7)}><p>{text(4)}</p></div>" for _ in some(1, 5)),
        }[kind]()
        return _wrap(random, wrapper, inner)

    def main_part() -> str:
        kind = random.random()
        if kind < 0.1:
            return f"<h2>{short()}</h2>"
        if kind < 0.17:
            return "<ul>" + "".join(f"<li>{pick()}</li>" for _ in some(2, 5)) + "</ul>"
        if kind < 0.22:
            return f"<blockquote>{text(2)}</blockquote>"
        return f"<p>{text(8) if random.random() < 0.75 else short()}</p>"

    wrapper = MAIN[random.integers(len(MAIN))]
    title = f"<h1>{short()}</h1>" * (random.random() < 0.8)
    regions = [(around(), False) for _ in some(0, 4)]
    inner = [(title, True)] + [(main_part(), True) for _ in some(1, 14)]
    if random.random() < 0.3:
        inner.insert(random.integers(1, len(inner) + 1), (around(), False))
    regions += [(_wrap(random, wrapper, part), main) for part, main in inner]
    regions += [(around(), False) for _ in some(0, 4)]
    blocks, labels = [], []
    for region, main in regions:
        new = split_blocks(f"<html><body>{region}")
        blocks += new
        labels += [main] * len(new)
    return blocks, labels
